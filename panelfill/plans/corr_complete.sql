WITH k AS (SELECT * FROM wide WHERE members IS NOT NULL AND cases_30 IS NOT NULL AND cases_40 IS NOT NULL AND unit_cost_30 IS NOT NULL AND unit_cost_40 IS NOT NULL)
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
SELECT 'cases_40' AS x, 'unit_cost_30' AS y, regr_count(unit_cost_30, cases_40) AS n, CASE WHEN regr_count(unit_cost_30, cases_40) >= 2 AND regr_sxx(unit_cost_30, cases_40) > 0 AND regr_syy(unit_cost_30, cases_40) > 0 THEN regr_sxy(unit_cost_30, cases_40) / sqrt(regr_sxx(unit_cost_30, cases_40) * regr_syy(unit_cost_30, cases_40)) END AS r FROM k
UNION ALL
SELECT 'cases_40' AS x, 'unit_cost_40' AS y, regr_count(unit_cost_40, cases_40) AS n, CASE WHEN regr_count(unit_cost_40, cases_40) >= 2 AND regr_sxx(unit_cost_40, cases_40) > 0 AND regr_syy(unit_cost_40, cases_40) > 0 THEN regr_sxy(unit_cost_40, cases_40) / sqrt(regr_sxx(unit_cost_40, cases_40) * regr_syy(unit_cost_40, cases_40)) END AS r FROM k
UNION ALL
SELECT 'unit_cost_30' AS x, 'unit_cost_40' AS y, regr_count(unit_cost_40, unit_cost_30) AS n, CASE WHEN regr_count(unit_cost_40, unit_cost_30) >= 2 AND regr_sxx(unit_cost_40, unit_cost_30) > 0 AND regr_syy(unit_cost_40, unit_cost_30) > 0 THEN regr_sxy(unit_cost_40, unit_cost_30) / sqrt(regr_sxx(unit_cost_40, unit_cost_30) * regr_syy(unit_cost_40, unit_cost_30)) END AS r FROM k
