WITH filled AS (
  SELECT t.row_id, r.predict_case, r.predict_unit_cost
  FROM test t LEFT JOIN (SELECT * FROM predictions WHERE run_name = 'trees_v2') r USING (row_id)
)
SELECT 'predict_case' AS "column", count(predict_case) AS n, count(*) - count(predict_case) AS n_null, avg(predict_case) AS mean,
  stddev_samp(predict_case) AS stddev, CAST(min(predict_case) AS DOUBLE) AS min, quantile_cont(predict_case, 0.25) AS p25,
  quantile_cont(predict_case, 0.5) AS p50, quantile_cont(predict_case, 0.75) AS p75, CAST(max(predict_case) AS DOUBLE) AS max FROM filled
UNION ALL
SELECT 'predict_unit_cost' AS "column", count(predict_unit_cost) AS n, count(*) - count(predict_unit_cost) AS n_null, avg(predict_unit_cost) AS mean,
  stddev_samp(predict_unit_cost) AS stddev, CAST(min(predict_unit_cost) AS DOUBLE) AS min, quantile_cont(predict_unit_cost, 0.25) AS p25,
  quantile_cont(predict_unit_cost, 0.5) AS p50, quantile_cont(predict_unit_cost, 0.75) AS p75, CAST(max(predict_unit_cost) AS DOUBLE) AS max FROM filled
