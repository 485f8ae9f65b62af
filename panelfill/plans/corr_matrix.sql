SELECT 'members' AS x, 'cases' AS y, regr_count(cases, members) AS n, CASE WHEN regr_count(cases, members) >= 2 AND regr_sxx(cases, members) > 0 AND regr_syy(cases, members) > 0 THEN regr_sxy(cases, members) / sqrt(regr_sxx(cases, members) * regr_syy(cases, members)) END AS r FROM train
UNION ALL
SELECT 'members' AS x, 'unit_cost' AS y, regr_count(unit_cost, members) AS n, CASE WHEN regr_count(unit_cost, members) >= 2 AND regr_sxx(unit_cost, members) > 0 AND regr_syy(unit_cost, members) > 0 THEN regr_sxy(unit_cost, members) / sqrt(regr_sxx(unit_cost, members) * regr_syy(unit_cost, members)) END AS r FROM train
UNION ALL
SELECT 'cases' AS x, 'members' AS y, regr_count(members, cases) AS n, CASE WHEN regr_count(members, cases) >= 2 AND regr_sxx(members, cases) > 0 AND regr_syy(members, cases) > 0 THEN regr_sxy(members, cases) / sqrt(regr_sxx(members, cases) * regr_syy(members, cases)) END AS r FROM train
UNION ALL
SELECT 'cases' AS x, 'unit_cost' AS y, regr_count(unit_cost, cases) AS n, CASE WHEN regr_count(unit_cost, cases) >= 2 AND regr_sxx(unit_cost, cases) > 0 AND regr_syy(unit_cost, cases) > 0 THEN regr_sxy(unit_cost, cases) / sqrt(regr_sxx(unit_cost, cases) * regr_syy(unit_cost, cases)) END AS r FROM train
UNION ALL
SELECT 'unit_cost' AS x, 'members' AS y, regr_count(members, unit_cost) AS n, CASE WHEN regr_count(members, unit_cost) >= 2 AND regr_sxx(members, unit_cost) > 0 AND regr_syy(members, unit_cost) > 0 THEN regr_sxy(members, unit_cost) / sqrt(regr_sxx(members, unit_cost) * regr_syy(members, unit_cost)) END AS r FROM train
UNION ALL
SELECT 'unit_cost' AS x, 'cases' AS y, regr_count(cases, unit_cost) AS n, CASE WHEN regr_count(cases, unit_cost) >= 2 AND regr_sxx(cases, unit_cost) > 0 AND regr_syy(cases, unit_cost) > 0 THEN regr_sxy(cases, unit_cost) / sqrt(regr_sxx(cases, unit_cost) * regr_syy(cases, unit_cost)) END AS r FROM train
