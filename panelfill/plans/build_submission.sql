WITH known AS (
  SELECT DISTINCT lower(trim(run_name)) AS run_name, row_id,
    CASE WHEN isnan(predict_case) THEN NULL ELSE predict_case END AS predict_case,
    CASE WHEN isnan(predict_unit_cost) THEN NULL ELSE predict_unit_cost END AS predict_unit_cost
  FROM prior_predictions
),
usable AS (SELECT * FROM known QUALIFY count(*) OVER (PARTITION BY run_name, row_id) = 1)
SELECT t.row_id,
  CASE WHEN coalesce(a.predict_case, b.predict_case) < 1 THEN 1 ELSE coalesce(a.predict_case, b.predict_case) END AS predict_case,
  coalesce(b.predict_unit_cost, a.predict_unit_cost) AS predict_unit_cost
FROM test t
LEFT JOIN (SELECT * FROM usable WHERE run_name = 'trees_v2') a USING (row_id)
LEFT JOIN (SELECT * FROM usable WHERE run_name = 'neighbour_v1') b USING (row_id)
