WITH all_runs AS (
  SELECT DISTINCT lower(trim(run_name)) AS run_name, row_id FROM prior_predictions
),
pairs AS (
  SELECT a.run_name, t.cases, t.unit_cost, p.predict_case, p.predict_unit_cost
  FROM all_runs a
  LEFT JOIN predictions p USING (run_name, row_id)
  LEFT JOIN train t USING (row_id)
),
long AS (
  SELECT run_name, 'cases' AS measure, cases AS a, predict_case AS p FROM pairs
  UNION ALL SELECT run_name, 'unit_cost', unit_cost, predict_unit_cost FROM pairs
)
SELECT run_name, measure,
  count(*) FILTER (WHERE a IS NOT NULL AND p IS NOT NULL) AS n,
  count(*) FILTER (WHERE a IS NOT NULL AND p IS NOT NULL AND a = 0) AS n_zero,
  100 * avg(abs(a - p) / abs(a)) FILTER (WHERE a IS NOT NULL AND p IS NOT NULL AND a <> 0) AS mape,
  avg(abs(a - p)) FILTER (WHERE a IS NOT NULL AND p IS NOT NULL) AS mae
FROM long GROUP BY run_name, measure
