WITH o AS (
  SELECT split,
    lag(cases, 1) OVER w AS cases_lag1, lead(cases, 1) OVER w AS cases_lead1,
    lag(cases, 2) OVER w AS cases_lag2, lead(cases, 2) OVER w AS cases_lead2,
    lag(cases, 3) OVER w AS cases_lag3, lead(cases, 3) OVER w AS cases_lead3,
    lag(cases, 6) OVER w AS cases_lag6, lead(cases, 6) OVER w AS cases_lead6,
    lag(members, 1) OVER w AS members_lag1, lead(members, 1) OVER w AS members_lead1,
    lag(members, 2) OVER w AS members_lag2, lead(members, 2) OVER w AS members_lead2,
    lag(members, 3) OVER w AS members_lag3, lead(members, 3) OVER w AS members_lead3,
    lag(members, 6) OVER w AS members_lag6, lead(members, 6) OVER w AS members_lead6
  FROM panel WINDOW w AS (PARTITION BY region, service ORDER BY period, row_id)
),
l AS (SELECT split, 'cases_lag1' AS "column", cases_lag1 IS NOT NULL AS present FROM o 
  UNION ALL SELECT split, 'cases_lead1', cases_lead1 IS NOT NULL FROM o 
  UNION ALL SELECT split, 'cases_lag2', cases_lag2 IS NOT NULL FROM o 
  UNION ALL SELECT split, 'cases_lead2', cases_lead2 IS NOT NULL FROM o 
  UNION ALL SELECT split, 'cases_lag3', cases_lag3 IS NOT NULL FROM o 
  UNION ALL SELECT split, 'cases_lead3', cases_lead3 IS NOT NULL FROM o 
  UNION ALL SELECT split, 'cases_lag6', cases_lag6 IS NOT NULL FROM o 
  UNION ALL SELECT split, 'cases_lead6', cases_lead6 IS NOT NULL FROM o 
  UNION ALL SELECT split, 'members_lag1', members_lag1 IS NOT NULL FROM o 
  UNION ALL SELECT split, 'members_lead1', members_lead1 IS NOT NULL FROM o 
  UNION ALL SELECT split, 'members_lag2', members_lag2 IS NOT NULL FROM o 
  UNION ALL SELECT split, 'members_lead2', members_lead2 IS NOT NULL FROM o 
  UNION ALL SELECT split, 'members_lag3', members_lag3 IS NOT NULL FROM o 
  UNION ALL SELECT split, 'members_lead3', members_lead3 IS NOT NULL FROM o 
  UNION ALL SELECT split, 'members_lag6', members_lag6 IS NOT NULL FROM o 
  UNION ALL SELECT split, 'members_lead6', members_lead6 IS NOT NULL FROM o)
SELECT split, "column", count(*) AS n_rows, count(*) FILTER (WHERE present) AS n_present,
  count(*) FILTER (WHERE present) / count(*) AS share
FROM l
GROUP BY split, "column"
