WITH known AS (
  SELECT DISTINCT row_id,
    CASE WHEN isnan(predict_case) THEN NULL ELSE predict_case END AS predict_case,
    CASE WHEN isnan(predict_unit_cost) THEN NULL ELSE predict_unit_cost END AS predict_unit_cost
  FROM prior_predictions WHERE lower(trim(run_name)) = 'trees_v2'
),
usable AS (SELECT * FROM known QUALIFY count(*) OVER (PARTITION BY row_id) = 1),
filled AS (
  SELECT p.period, p.service, p.split,
    CASE WHEN split = 'Test' THEN predict_case ELSE cases END AS v,
    CASE WHEN split = 'Test' THEN predict_unit_cost ELSE unit_cost END AS u
  FROM panel p LEFT JOIN usable USING (row_id)
)
SELECT period, service,
  count(*) FILTER (split = 'Train') AS n_train, count(*) FILTER (split = 'Test') AS n_test,
  count(*) FILTER (v IS NULL OR u IS NULL) AS n_open,
  sum(v) AS total_cases, sum(v * u) AS total_cost,
  sum(v) FILTER (split = 'Test') AS filled_cases, sum(v * u) FILTER (split = 'Test') AS filled_cost,
  sum(v * u) FILTER (split = 'Test') / nullif(sum(v * u), 0) AS filled_share
FROM filled GROUP BY period, service
