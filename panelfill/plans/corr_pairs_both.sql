WITH o AS (
  SELECT *, lead(members) OVER w AS members_lead1, lag(members) OVER w AS members_lag1, lead(cases_30) OVER w AS cases_30_lead1, lag(cases_30) OVER w AS cases_30_lag1, lead(cases_40) OVER w AS cases_40_lead1, lag(cases_40) OVER w AS cases_40_lag1, lead(unit_cost_30) OVER w AS unit_cost_30_lead1, lag(unit_cost_30) OVER w AS unit_cost_30_lag1, lead(unit_cost_40) OVER w AS unit_cost_40_lead1, lag(unit_cost_40) OVER w AS unit_cost_40_lag1
  FROM wide WINDOW w AS (PARTITION BY region ORDER BY period)
),
k AS (SELECT * FROM o WHERE members IS NOT NULL AND cases_30 IS NOT NULL AND cases_40 IS NOT NULL AND unit_cost_30 IS NOT NULL AND unit_cost_40 IS NOT NULL AND members_lead1 IS NOT NULL AND cases_30_lead1 IS NOT NULL AND cases_40_lead1 IS NOT NULL AND unit_cost_30_lead1 IS NOT NULL AND unit_cost_40_lead1 IS NOT NULL AND members_lag1 IS NOT NULL AND cases_30_lag1 IS NOT NULL AND cases_40_lag1 IS NOT NULL AND unit_cost_30_lag1 IS NOT NULL AND unit_cost_40_lag1 IS NOT NULL),
all_pairs AS (
SELECT 'members' AS x, 'cases_30' AS y, regr_count(cases_30, members) AS n, CASE WHEN regr_count(cases_30, members) >= 2 AND regr_sxx(cases_30, members) > 0 AND regr_syy(cases_30, members) > 0 THEN regr_sxy(cases_30, members) / sqrt(regr_sxx(cases_30, members) * regr_syy(cases_30, members)) END AS r FROM k
UNION ALL
SELECT 'members' AS x, 'cases_40' AS y, regr_count(cases_40, members) AS n, CASE WHEN regr_count(cases_40, members) >= 2 AND regr_sxx(cases_40, members) > 0 AND regr_syy(cases_40, members) > 0 THEN regr_sxy(cases_40, members) / sqrt(regr_sxx(cases_40, members) * regr_syy(cases_40, members)) END AS r FROM k
UNION ALL
SELECT 'members' AS x, 'unit_cost_30' AS y, regr_count(unit_cost_30, members) AS n, CASE WHEN regr_count(unit_cost_30, members) >= 2 AND regr_sxx(unit_cost_30, members) > 0 AND regr_syy(unit_cost_30, members) > 0 THEN regr_sxy(unit_cost_30, members) / sqrt(regr_sxx(unit_cost_30, members) * regr_syy(unit_cost_30, members)) END AS r FROM k
UNION ALL
SELECT 'members' AS x, 'unit_cost_40' AS y, regr_count(unit_cost_40, members) AS n, CASE WHEN regr_count(unit_cost_40, members) >= 2 AND regr_sxx(unit_cost_40, members) > 0 AND regr_syy(unit_cost_40, members) > 0 THEN regr_sxy(unit_cost_40, members) / sqrt(regr_sxx(unit_cost_40, members) * regr_syy(unit_cost_40, members)) END AS r FROM k
UNION ALL
SELECT 'cases_30' AS x, 'cases_40' AS y, regr_count(cases_40, cases_30) AS n, CASE WHEN regr_count(cases_40, cases_30) >= 2 AND regr_sxx(cases_40, cases_30) > 0 AND regr_syy(cases_40, cases_30) > 0 THEN regr_sxy(cases_40, cases_30) / sqrt(regr_sxx(cases_40, cases_30) * regr_syy(cases_40, cases_30)) END AS r FROM k
UNION ALL
SELECT 'cases_30' AS x, 'unit_cost_30' AS y, regr_count(unit_cost_30, cases_30) AS n, CASE WHEN regr_count(unit_cost_30, cases_30) >= 2 AND regr_sxx(unit_cost_30, cases_30) > 0 AND regr_syy(unit_cost_30, cases_30) > 0 THEN regr_sxy(unit_cost_30, cases_30) / sqrt(regr_sxx(unit_cost_30, cases_30) * regr_syy(unit_cost_30, cases_30)) END AS r FROM k
UNION ALL
SELECT 'cases_30' AS x, 'unit_cost_40' AS y, regr_count(unit_cost_40, cases_30) AS n, CASE WHEN regr_count(unit_cost_40, cases_30) >= 2 AND regr_sxx(unit_cost_40, cases_30) > 0 AND regr_syy(unit_cost_40, cases_30) > 0 THEN regr_sxy(unit_cost_40, cases_30) / sqrt(regr_sxx(unit_cost_40, cases_30) * regr_syy(unit_cost_40, cases_30)) END AS r FROM k
UNION ALL
SELECT 'cases_30' AS x, 'members_lead1' AS y, regr_count(members_lead1, cases_30) AS n, CASE WHEN regr_count(members_lead1, cases_30) >= 2 AND regr_sxx(members_lead1, cases_30) > 0 AND regr_syy(members_lead1, cases_30) > 0 THEN regr_sxy(members_lead1, cases_30) / sqrt(regr_sxx(members_lead1, cases_30) * regr_syy(members_lead1, cases_30)) END AS r FROM k
UNION ALL
SELECT 'cases_30' AS x, 'cases_30_lead1' AS y, regr_count(cases_30_lead1, cases_30) AS n, CASE WHEN regr_count(cases_30_lead1, cases_30) >= 2 AND regr_sxx(cases_30_lead1, cases_30) > 0 AND regr_syy(cases_30_lead1, cases_30) > 0 THEN regr_sxy(cases_30_lead1, cases_30) / sqrt(regr_sxx(cases_30_lead1, cases_30) * regr_syy(cases_30_lead1, cases_30)) END AS r FROM k
UNION ALL
SELECT 'cases_30' AS x, 'cases_40_lead1' AS y, regr_count(cases_40_lead1, cases_30) AS n, CASE WHEN regr_count(cases_40_lead1, cases_30) >= 2 AND regr_sxx(cases_40_lead1, cases_30) > 0 AND regr_syy(cases_40_lead1, cases_30) > 0 THEN regr_sxy(cases_40_lead1, cases_30) / sqrt(regr_sxx(cases_40_lead1, cases_30) * regr_syy(cases_40_lead1, cases_30)) END AS r FROM k
UNION ALL
SELECT 'cases_30' AS x, 'unit_cost_30_lead1' AS y, regr_count(unit_cost_30_lead1, cases_30) AS n, CASE WHEN regr_count(unit_cost_30_lead1, cases_30) >= 2 AND regr_sxx(unit_cost_30_lead1, cases_30) > 0 AND regr_syy(unit_cost_30_lead1, cases_30) > 0 THEN regr_sxy(unit_cost_30_lead1, cases_30) / sqrt(regr_sxx(unit_cost_30_lead1, cases_30) * regr_syy(unit_cost_30_lead1, cases_30)) END AS r FROM k
UNION ALL
SELECT 'cases_30' AS x, 'unit_cost_40_lead1' AS y, regr_count(unit_cost_40_lead1, cases_30) AS n, CASE WHEN regr_count(unit_cost_40_lead1, cases_30) >= 2 AND regr_sxx(unit_cost_40_lead1, cases_30) > 0 AND regr_syy(unit_cost_40_lead1, cases_30) > 0 THEN regr_sxy(unit_cost_40_lead1, cases_30) / sqrt(regr_sxx(unit_cost_40_lead1, cases_30) * regr_syy(unit_cost_40_lead1, cases_30)) END AS r FROM k
UNION ALL
SELECT 'cases_30' AS x, 'members_lag1' AS y, regr_count(members_lag1, cases_30) AS n, CASE WHEN regr_count(members_lag1, cases_30) >= 2 AND regr_sxx(members_lag1, cases_30) > 0 AND regr_syy(members_lag1, cases_30) > 0 THEN regr_sxy(members_lag1, cases_30) / sqrt(regr_sxx(members_lag1, cases_30) * regr_syy(members_lag1, cases_30)) END AS r FROM k
UNION ALL
SELECT 'cases_30' AS x, 'cases_30_lag1' AS y, regr_count(cases_30_lag1, cases_30) AS n, CASE WHEN regr_count(cases_30_lag1, cases_30) >= 2 AND regr_sxx(cases_30_lag1, cases_30) > 0 AND regr_syy(cases_30_lag1, cases_30) > 0 THEN regr_sxy(cases_30_lag1, cases_30) / sqrt(regr_sxx(cases_30_lag1, cases_30) * regr_syy(cases_30_lag1, cases_30)) END AS r FROM k
UNION ALL
SELECT 'cases_30' AS x, 'cases_40_lag1' AS y, regr_count(cases_40_lag1, cases_30) AS n, CASE WHEN regr_count(cases_40_lag1, cases_30) >= 2 AND regr_sxx(cases_40_lag1, cases_30) > 0 AND regr_syy(cases_40_lag1, cases_30) > 0 THEN regr_sxy(cases_40_lag1, cases_30) / sqrt(regr_sxx(cases_40_lag1, cases_30) * regr_syy(cases_40_lag1, cases_30)) END AS r FROM k
UNION ALL
SELECT 'cases_30' AS x, 'unit_cost_30_lag1' AS y, regr_count(unit_cost_30_lag1, cases_30) AS n, CASE WHEN regr_count(unit_cost_30_lag1, cases_30) >= 2 AND regr_sxx(unit_cost_30_lag1, cases_30) > 0 AND regr_syy(unit_cost_30_lag1, cases_30) > 0 THEN regr_sxy(unit_cost_30_lag1, cases_30) / sqrt(regr_sxx(unit_cost_30_lag1, cases_30) * regr_syy(unit_cost_30_lag1, cases_30)) END AS r FROM k
UNION ALL
SELECT 'cases_30' AS x, 'unit_cost_40_lag1' AS y, regr_count(unit_cost_40_lag1, cases_30) AS n, CASE WHEN regr_count(unit_cost_40_lag1, cases_30) >= 2 AND regr_sxx(unit_cost_40_lag1, cases_30) > 0 AND regr_syy(unit_cost_40_lag1, cases_30) > 0 THEN regr_sxy(unit_cost_40_lag1, cases_30) / sqrt(regr_sxx(unit_cost_40_lag1, cases_30) * regr_syy(unit_cost_40_lag1, cases_30)) END AS r FROM k
UNION ALL
SELECT 'cases_40' AS x, 'unit_cost_30' AS y, regr_count(unit_cost_30, cases_40) AS n, CASE WHEN regr_count(unit_cost_30, cases_40) >= 2 AND regr_sxx(unit_cost_30, cases_40) > 0 AND regr_syy(unit_cost_30, cases_40) > 0 THEN regr_sxy(unit_cost_30, cases_40) / sqrt(regr_sxx(unit_cost_30, cases_40) * regr_syy(unit_cost_30, cases_40)) END AS r FROM k
UNION ALL
SELECT 'cases_40' AS x, 'unit_cost_40' AS y, regr_count(unit_cost_40, cases_40) AS n, CASE WHEN regr_count(unit_cost_40, cases_40) >= 2 AND regr_sxx(unit_cost_40, cases_40) > 0 AND regr_syy(unit_cost_40, cases_40) > 0 THEN regr_sxy(unit_cost_40, cases_40) / sqrt(regr_sxx(unit_cost_40, cases_40) * regr_syy(unit_cost_40, cases_40)) END AS r FROM k
UNION ALL
SELECT 'cases_40' AS x, 'members_lead1' AS y, regr_count(members_lead1, cases_40) AS n, CASE WHEN regr_count(members_lead1, cases_40) >= 2 AND regr_sxx(members_lead1, cases_40) > 0 AND regr_syy(members_lead1, cases_40) > 0 THEN regr_sxy(members_lead1, cases_40) / sqrt(regr_sxx(members_lead1, cases_40) * regr_syy(members_lead1, cases_40)) END AS r FROM k
UNION ALL
SELECT 'cases_40' AS x, 'cases_30_lead1' AS y, regr_count(cases_30_lead1, cases_40) AS n, CASE WHEN regr_count(cases_30_lead1, cases_40) >= 2 AND regr_sxx(cases_30_lead1, cases_40) > 0 AND regr_syy(cases_30_lead1, cases_40) > 0 THEN regr_sxy(cases_30_lead1, cases_40) / sqrt(regr_sxx(cases_30_lead1, cases_40) * regr_syy(cases_30_lead1, cases_40)) END AS r FROM k
UNION ALL
SELECT 'cases_40' AS x, 'cases_40_lead1' AS y, regr_count(cases_40_lead1, cases_40) AS n, CASE WHEN regr_count(cases_40_lead1, cases_40) >= 2 AND regr_sxx(cases_40_lead1, cases_40) > 0 AND regr_syy(cases_40_lead1, cases_40) > 0 THEN regr_sxy(cases_40_lead1, cases_40) / sqrt(regr_sxx(cases_40_lead1, cases_40) * regr_syy(cases_40_lead1, cases_40)) END AS r FROM k
UNION ALL
SELECT 'cases_40' AS x, 'unit_cost_30_lead1' AS y, regr_count(unit_cost_30_lead1, cases_40) AS n, CASE WHEN regr_count(unit_cost_30_lead1, cases_40) >= 2 AND regr_sxx(unit_cost_30_lead1, cases_40) > 0 AND regr_syy(unit_cost_30_lead1, cases_40) > 0 THEN regr_sxy(unit_cost_30_lead1, cases_40) / sqrt(regr_sxx(unit_cost_30_lead1, cases_40) * regr_syy(unit_cost_30_lead1, cases_40)) END AS r FROM k
UNION ALL
SELECT 'cases_40' AS x, 'unit_cost_40_lead1' AS y, regr_count(unit_cost_40_lead1, cases_40) AS n, CASE WHEN regr_count(unit_cost_40_lead1, cases_40) >= 2 AND regr_sxx(unit_cost_40_lead1, cases_40) > 0 AND regr_syy(unit_cost_40_lead1, cases_40) > 0 THEN regr_sxy(unit_cost_40_lead1, cases_40) / sqrt(regr_sxx(unit_cost_40_lead1, cases_40) * regr_syy(unit_cost_40_lead1, cases_40)) END AS r FROM k
UNION ALL
SELECT 'cases_40' AS x, 'members_lag1' AS y, regr_count(members_lag1, cases_40) AS n, CASE WHEN regr_count(members_lag1, cases_40) >= 2 AND regr_sxx(members_lag1, cases_40) > 0 AND regr_syy(members_lag1, cases_40) > 0 THEN regr_sxy(members_lag1, cases_40) / sqrt(regr_sxx(members_lag1, cases_40) * regr_syy(members_lag1, cases_40)) END AS r FROM k
UNION ALL
SELECT 'cases_40' AS x, 'cases_30_lag1' AS y, regr_count(cases_30_lag1, cases_40) AS n, CASE WHEN regr_count(cases_30_lag1, cases_40) >= 2 AND regr_sxx(cases_30_lag1, cases_40) > 0 AND regr_syy(cases_30_lag1, cases_40) > 0 THEN regr_sxy(cases_30_lag1, cases_40) / sqrt(regr_sxx(cases_30_lag1, cases_40) * regr_syy(cases_30_lag1, cases_40)) END AS r FROM k
UNION ALL
SELECT 'cases_40' AS x, 'cases_40_lag1' AS y, regr_count(cases_40_lag1, cases_40) AS n, CASE WHEN regr_count(cases_40_lag1, cases_40) >= 2 AND regr_sxx(cases_40_lag1, cases_40) > 0 AND regr_syy(cases_40_lag1, cases_40) > 0 THEN regr_sxy(cases_40_lag1, cases_40) / sqrt(regr_sxx(cases_40_lag1, cases_40) * regr_syy(cases_40_lag1, cases_40)) END AS r FROM k
UNION ALL
SELECT 'cases_40' AS x, 'unit_cost_30_lag1' AS y, regr_count(unit_cost_30_lag1, cases_40) AS n, CASE WHEN regr_count(unit_cost_30_lag1, cases_40) >= 2 AND regr_sxx(unit_cost_30_lag1, cases_40) > 0 AND regr_syy(unit_cost_30_lag1, cases_40) > 0 THEN regr_sxy(unit_cost_30_lag1, cases_40) / sqrt(regr_sxx(unit_cost_30_lag1, cases_40) * regr_syy(unit_cost_30_lag1, cases_40)) END AS r FROM k
UNION ALL
SELECT 'cases_40' AS x, 'unit_cost_40_lag1' AS y, regr_count(unit_cost_40_lag1, cases_40) AS n, CASE WHEN regr_count(unit_cost_40_lag1, cases_40) >= 2 AND regr_sxx(unit_cost_40_lag1, cases_40) > 0 AND regr_syy(unit_cost_40_lag1, cases_40) > 0 THEN regr_sxy(unit_cost_40_lag1, cases_40) / sqrt(regr_sxx(unit_cost_40_lag1, cases_40) * regr_syy(unit_cost_40_lag1, cases_40)) END AS r FROM k
UNION ALL
SELECT 'unit_cost_30' AS x, 'unit_cost_40' AS y, regr_count(unit_cost_40, unit_cost_30) AS n, CASE WHEN regr_count(unit_cost_40, unit_cost_30) >= 2 AND regr_sxx(unit_cost_40, unit_cost_30) > 0 AND regr_syy(unit_cost_40, unit_cost_30) > 0 THEN regr_sxy(unit_cost_40, unit_cost_30) / sqrt(regr_sxx(unit_cost_40, unit_cost_30) * regr_syy(unit_cost_40, unit_cost_30)) END AS r FROM k
UNION ALL
SELECT 'unit_cost_30' AS x, 'members_lead1' AS y, regr_count(members_lead1, unit_cost_30) AS n, CASE WHEN regr_count(members_lead1, unit_cost_30) >= 2 AND regr_sxx(members_lead1, unit_cost_30) > 0 AND regr_syy(members_lead1, unit_cost_30) > 0 THEN regr_sxy(members_lead1, unit_cost_30) / sqrt(regr_sxx(members_lead1, unit_cost_30) * regr_syy(members_lead1, unit_cost_30)) END AS r FROM k
UNION ALL
SELECT 'unit_cost_30' AS x, 'cases_30_lead1' AS y, regr_count(cases_30_lead1, unit_cost_30) AS n, CASE WHEN regr_count(cases_30_lead1, unit_cost_30) >= 2 AND regr_sxx(cases_30_lead1, unit_cost_30) > 0 AND regr_syy(cases_30_lead1, unit_cost_30) > 0 THEN regr_sxy(cases_30_lead1, unit_cost_30) / sqrt(regr_sxx(cases_30_lead1, unit_cost_30) * regr_syy(cases_30_lead1, unit_cost_30)) END AS r FROM k
UNION ALL
SELECT 'unit_cost_30' AS x, 'cases_40_lead1' AS y, regr_count(cases_40_lead1, unit_cost_30) AS n, CASE WHEN regr_count(cases_40_lead1, unit_cost_30) >= 2 AND regr_sxx(cases_40_lead1, unit_cost_30) > 0 AND regr_syy(cases_40_lead1, unit_cost_30) > 0 THEN regr_sxy(cases_40_lead1, unit_cost_30) / sqrt(regr_sxx(cases_40_lead1, unit_cost_30) * regr_syy(cases_40_lead1, unit_cost_30)) END AS r FROM k
UNION ALL
SELECT 'unit_cost_30' AS x, 'unit_cost_30_lead1' AS y, regr_count(unit_cost_30_lead1, unit_cost_30) AS n, CASE WHEN regr_count(unit_cost_30_lead1, unit_cost_30) >= 2 AND regr_sxx(unit_cost_30_lead1, unit_cost_30) > 0 AND regr_syy(unit_cost_30_lead1, unit_cost_30) > 0 THEN regr_sxy(unit_cost_30_lead1, unit_cost_30) / sqrt(regr_sxx(unit_cost_30_lead1, unit_cost_30) * regr_syy(unit_cost_30_lead1, unit_cost_30)) END AS r FROM k
UNION ALL
SELECT 'unit_cost_30' AS x, 'unit_cost_40_lead1' AS y, regr_count(unit_cost_40_lead1, unit_cost_30) AS n, CASE WHEN regr_count(unit_cost_40_lead1, unit_cost_30) >= 2 AND regr_sxx(unit_cost_40_lead1, unit_cost_30) > 0 AND regr_syy(unit_cost_40_lead1, unit_cost_30) > 0 THEN regr_sxy(unit_cost_40_lead1, unit_cost_30) / sqrt(regr_sxx(unit_cost_40_lead1, unit_cost_30) * regr_syy(unit_cost_40_lead1, unit_cost_30)) END AS r FROM k
UNION ALL
SELECT 'unit_cost_30' AS x, 'members_lag1' AS y, regr_count(members_lag1, unit_cost_30) AS n, CASE WHEN regr_count(members_lag1, unit_cost_30) >= 2 AND regr_sxx(members_lag1, unit_cost_30) > 0 AND regr_syy(members_lag1, unit_cost_30) > 0 THEN regr_sxy(members_lag1, unit_cost_30) / sqrt(regr_sxx(members_lag1, unit_cost_30) * regr_syy(members_lag1, unit_cost_30)) END AS r FROM k
UNION ALL
SELECT 'unit_cost_30' AS x, 'cases_30_lag1' AS y, regr_count(cases_30_lag1, unit_cost_30) AS n, CASE WHEN regr_count(cases_30_lag1, unit_cost_30) >= 2 AND regr_sxx(cases_30_lag1, unit_cost_30) > 0 AND regr_syy(cases_30_lag1, unit_cost_30) > 0 THEN regr_sxy(cases_30_lag1, unit_cost_30) / sqrt(regr_sxx(cases_30_lag1, unit_cost_30) * regr_syy(cases_30_lag1, unit_cost_30)) END AS r FROM k
UNION ALL
SELECT 'unit_cost_30' AS x, 'cases_40_lag1' AS y, regr_count(cases_40_lag1, unit_cost_30) AS n, CASE WHEN regr_count(cases_40_lag1, unit_cost_30) >= 2 AND regr_sxx(cases_40_lag1, unit_cost_30) > 0 AND regr_syy(cases_40_lag1, unit_cost_30) > 0 THEN regr_sxy(cases_40_lag1, unit_cost_30) / sqrt(regr_sxx(cases_40_lag1, unit_cost_30) * regr_syy(cases_40_lag1, unit_cost_30)) END AS r FROM k
UNION ALL
SELECT 'unit_cost_30' AS x, 'unit_cost_30_lag1' AS y, regr_count(unit_cost_30_lag1, unit_cost_30) AS n, CASE WHEN regr_count(unit_cost_30_lag1, unit_cost_30) >= 2 AND regr_sxx(unit_cost_30_lag1, unit_cost_30) > 0 AND regr_syy(unit_cost_30_lag1, unit_cost_30) > 0 THEN regr_sxy(unit_cost_30_lag1, unit_cost_30) / sqrt(regr_sxx(unit_cost_30_lag1, unit_cost_30) * regr_syy(unit_cost_30_lag1, unit_cost_30)) END AS r FROM k
UNION ALL
SELECT 'unit_cost_30' AS x, 'unit_cost_40_lag1' AS y, regr_count(unit_cost_40_lag1, unit_cost_30) AS n, CASE WHEN regr_count(unit_cost_40_lag1, unit_cost_30) >= 2 AND regr_sxx(unit_cost_40_lag1, unit_cost_30) > 0 AND regr_syy(unit_cost_40_lag1, unit_cost_30) > 0 THEN regr_sxy(unit_cost_40_lag1, unit_cost_30) / sqrt(regr_sxx(unit_cost_40_lag1, unit_cost_30) * regr_syy(unit_cost_40_lag1, unit_cost_30)) END AS r FROM k
UNION ALL
SELECT 'unit_cost_40' AS x, 'members_lead1' AS y, regr_count(members_lead1, unit_cost_40) AS n, CASE WHEN regr_count(members_lead1, unit_cost_40) >= 2 AND regr_sxx(members_lead1, unit_cost_40) > 0 AND regr_syy(members_lead1, unit_cost_40) > 0 THEN regr_sxy(members_lead1, unit_cost_40) / sqrt(regr_sxx(members_lead1, unit_cost_40) * regr_syy(members_lead1, unit_cost_40)) END AS r FROM k
UNION ALL
SELECT 'unit_cost_40' AS x, 'cases_30_lead1' AS y, regr_count(cases_30_lead1, unit_cost_40) AS n, CASE WHEN regr_count(cases_30_lead1, unit_cost_40) >= 2 AND regr_sxx(cases_30_lead1, unit_cost_40) > 0 AND regr_syy(cases_30_lead1, unit_cost_40) > 0 THEN regr_sxy(cases_30_lead1, unit_cost_40) / sqrt(regr_sxx(cases_30_lead1, unit_cost_40) * regr_syy(cases_30_lead1, unit_cost_40)) END AS r FROM k
UNION ALL
SELECT 'unit_cost_40' AS x, 'cases_40_lead1' AS y, regr_count(cases_40_lead1, unit_cost_40) AS n, CASE WHEN regr_count(cases_40_lead1, unit_cost_40) >= 2 AND regr_sxx(cases_40_lead1, unit_cost_40) > 0 AND regr_syy(cases_40_lead1, unit_cost_40) > 0 THEN regr_sxy(cases_40_lead1, unit_cost_40) / sqrt(regr_sxx(cases_40_lead1, unit_cost_40) * regr_syy(cases_40_lead1, unit_cost_40)) END AS r FROM k
UNION ALL
SELECT 'unit_cost_40' AS x, 'unit_cost_30_lead1' AS y, regr_count(unit_cost_30_lead1, unit_cost_40) AS n, CASE WHEN regr_count(unit_cost_30_lead1, unit_cost_40) >= 2 AND regr_sxx(unit_cost_30_lead1, unit_cost_40) > 0 AND regr_syy(unit_cost_30_lead1, unit_cost_40) > 0 THEN regr_sxy(unit_cost_30_lead1, unit_cost_40) / sqrt(regr_sxx(unit_cost_30_lead1, unit_cost_40) * regr_syy(unit_cost_30_lead1, unit_cost_40)) END AS r FROM k
UNION ALL
SELECT 'unit_cost_40' AS x, 'unit_cost_40_lead1' AS y, regr_count(unit_cost_40_lead1, unit_cost_40) AS n, CASE WHEN regr_count(unit_cost_40_lead1, unit_cost_40) >= 2 AND regr_sxx(unit_cost_40_lead1, unit_cost_40) > 0 AND regr_syy(unit_cost_40_lead1, unit_cost_40) > 0 THEN regr_sxy(unit_cost_40_lead1, unit_cost_40) / sqrt(regr_sxx(unit_cost_40_lead1, unit_cost_40) * regr_syy(unit_cost_40_lead1, unit_cost_40)) END AS r FROM k
UNION ALL
SELECT 'unit_cost_40' AS x, 'members_lag1' AS y, regr_count(members_lag1, unit_cost_40) AS n, CASE WHEN regr_count(members_lag1, unit_cost_40) >= 2 AND regr_sxx(members_lag1, unit_cost_40) > 0 AND regr_syy(members_lag1, unit_cost_40) > 0 THEN regr_sxy(members_lag1, unit_cost_40) / sqrt(regr_sxx(members_lag1, unit_cost_40) * regr_syy(members_lag1, unit_cost_40)) END AS r FROM k
UNION ALL
SELECT 'unit_cost_40' AS x, 'cases_30_lag1' AS y, regr_count(cases_30_lag1, unit_cost_40) AS n, CASE WHEN regr_count(cases_30_lag1, unit_cost_40) >= 2 AND regr_sxx(cases_30_lag1, unit_cost_40) > 0 AND regr_syy(cases_30_lag1, unit_cost_40) > 0 THEN regr_sxy(cases_30_lag1, unit_cost_40) / sqrt(regr_sxx(cases_30_lag1, unit_cost_40) * regr_syy(cases_30_lag1, unit_cost_40)) END AS r FROM k
UNION ALL
SELECT 'unit_cost_40' AS x, 'cases_40_lag1' AS y, regr_count(cases_40_lag1, unit_cost_40) AS n, CASE WHEN regr_count(cases_40_lag1, unit_cost_40) >= 2 AND regr_sxx(cases_40_lag1, unit_cost_40) > 0 AND regr_syy(cases_40_lag1, unit_cost_40) > 0 THEN regr_sxy(cases_40_lag1, unit_cost_40) / sqrt(regr_sxx(cases_40_lag1, unit_cost_40) * regr_syy(cases_40_lag1, unit_cost_40)) END AS r FROM k
UNION ALL
SELECT 'unit_cost_40' AS x, 'unit_cost_30_lag1' AS y, regr_count(unit_cost_30_lag1, unit_cost_40) AS n, CASE WHEN regr_count(unit_cost_30_lag1, unit_cost_40) >= 2 AND regr_sxx(unit_cost_30_lag1, unit_cost_40) > 0 AND regr_syy(unit_cost_30_lag1, unit_cost_40) > 0 THEN regr_sxy(unit_cost_30_lag1, unit_cost_40) / sqrt(regr_sxx(unit_cost_30_lag1, unit_cost_40) * regr_syy(unit_cost_30_lag1, unit_cost_40)) END AS r FROM k
UNION ALL
SELECT 'unit_cost_40' AS x, 'unit_cost_40_lag1' AS y, regr_count(unit_cost_40_lag1, unit_cost_40) AS n, CASE WHEN regr_count(unit_cost_40_lag1, unit_cost_40) >= 2 AND regr_sxx(unit_cost_40_lag1, unit_cost_40) > 0 AND regr_syy(unit_cost_40_lag1, unit_cost_40) > 0 THEN regr_sxy(unit_cost_40_lag1, unit_cost_40) / sqrt(regr_sxx(unit_cost_40_lag1, unit_cost_40) * regr_syy(unit_cost_40_lag1, unit_cost_40)) END AS r FROM k
)
SELECT * FROM all_pairs WHERE r IS NOT NULL
