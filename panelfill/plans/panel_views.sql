WITH
obs_norm AS (
  SELECT * REPLACE (
    CASE WHEN isnan(cases) THEN NULL ELSE cases END AS cases,
    CASE WHEN isnan(unit_cost) THEN NULL ELSE unit_cost END AS unit_cost)
  FROM observed_months
),
obs_latest AS (
  SELECT DISTINCT * FROM obs_norm
  QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY row_id)
),
current_cells AS (
  SELECT * FROM obs_latest
  QUALIFY count(*) OVER (PARTITION BY row_id) = 1
),
train AS (
  SELECT * EXCLUDE (loaded_at, source_file), 'Train' AS split FROM current_cells
),
test AS (
  SELECT m.*, CAST(NULL AS DOUBLE) AS cases, CAST(NULL AS DOUBLE) AS unit_cost, 'Test' AS split
  FROM (SELECT DISTINCT * FROM missing_months) m
  WHERE NOT EXISTS (
    SELECT 1 FROM train t
    WHERE t.region = m.region AND t.service = m.service AND t.period = m.period)
),
panel AS (
  SELECT * FROM train UNION ALL BY NAME SELECT * FROM test
),
prediction_rows AS (
  SELECT DISTINCT lower(trim(run_name)) AS run_name, row_id, predict_case, predict_unit_cost
  FROM prior_predictions
),
predictions AS (
  SELECT * FROM prediction_rows
  QUALIFY count(*) OVER (PARTITION BY run_name, row_id) = 1
),
wide AS (
  SELECT region, period,
    coalesce(max(members) FILTER (WHERE service = 30), max(members) FILTER (WHERE service = 40)) AS members,
    max(members) FILTER (WHERE service = 30) AS members_30,
    max(members) FILTER (WHERE service = 40) AS members_40,
    max(cases) FILTER (WHERE service = 30) AS cases_30,
    max(cases) FILTER (WHERE service = 40) AS cases_40,
    max(unit_cost) FILTER (WHERE service = 30) AS unit_cost_30,
    max(unit_cost) FILTER (WHERE service = 40) AS unit_cost_40
  FROM train
  WHERE service IN (30, 40)
  GROUP BY region, period
)
