SELECT row_id,
  lag(cases, 1) OVER w AS cases_lag1, lead(cases, 1) OVER w AS cases_lead1,
  lag(cases, 2) OVER w AS cases_lag2, lead(cases, 2) OVER w AS cases_lead2,
  lag(cases, 3) OVER w AS cases_lag3, lead(cases, 3) OVER w AS cases_lead3,
  lag(cases, 6) OVER w AS cases_lag6, lead(cases, 6) OVER w AS cases_lead6,
  lag(members, 1) OVER w AS members_lag1, lead(members, 1) OVER w AS members_lead1,
  lag(members, 2) OVER w AS members_lag2, lead(members, 2) OVER w AS members_lead2,
  lag(members, 3) OVER w AS members_lag3, lead(members, 3) OVER w AS members_lead3,
  lag(members, 6) OVER w AS members_lag6, lead(members, 6) OVER w AS members_lead6
FROM panel
WINDOW w AS (PARTITION BY region, service ORDER BY period, row_id)
