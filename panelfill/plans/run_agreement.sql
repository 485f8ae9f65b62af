WITH a AS (SELECT * FROM predictions WHERE run_name = 'neighbour_v1' AND row_id IN (SELECT row_id FROM test)),
b AS (SELECT * FROM predictions WHERE run_name = 'trees_v2'),
p AS (
  SELECT 'cases' AS measure, a.predict_case AS x, b.predict_case AS y FROM a JOIN b USING (row_id)
  UNION ALL
  SELECT 'unit_cost', a.predict_unit_cost, b.predict_unit_cost FROM a JOIN b USING (row_id)
)
SELECT 'neighbour_v1' AS run_a, 'trees_v2' AS run_b, measure, count(*) AS n,
  avg(abs(x - y)) AS mean_abs_diff,
  avg(CASE WHEN x <> 0 THEN abs(x - y) / abs(x) END) AS mean_rel_diff,
  CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
    THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS r
FROM p WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY measure
