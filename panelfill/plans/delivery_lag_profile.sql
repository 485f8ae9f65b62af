WITH d AS (
  SELECT period, row_id, loaded_at, count(*) AS copies FROM observed_months GROUP BY ALL
),
rows_distinct AS (SELECT DISTINCT * FROM observed_months),
per_cell AS (
  SELECT period, row_id, count(*) AS n_distinct FROM rows_distinct GROUP BY period, row_id
)
SELECT o.period, o.n_rows, c.n_distinct, c.n_cells, c.n_restated, o.first_loaded, o.last_loaded,
  CAST(floor(epoch_us(o.last_loaded - CAST(o.period + INTERVAL 1 MONTH AS TIMESTAMP)) / 86400000000.0) AS BIGINT)
    AS max_lag_days
FROM (
  SELECT period, count(*) AS n_rows, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
  FROM observed_months GROUP BY period
) o JOIN (
  SELECT period, sum(n_distinct) AS n_distinct, count(*) AS n_cells, count(*) FILTER (WHERE n_distinct > 1) AS n_restated
  FROM per_cell GROUP BY period
) c USING (period)
