WITH s AS (
  SELECT region, service, period, split,
    datediff('month', lag(period) OVER (PARTITION BY region, service ORDER BY period, row_id), period) - 1 AS gap
  FROM panel
)
SELECT region, service, min(period) AS first_period, max(period) AS last_period,
  CAST(datediff('month', min(period), max(period)) + 1 AS INTEGER) AS span_months,
  count(*) FILTER (WHERE split = 'Train') AS n_train, count(*) FILTER (WHERE split = 'Test') AS n_test,
  count(*) FILTER (WHERE gap > 0) AS n_gaps, CAST(coalesce(max(greatest(gap, 0)), 0) AS INTEGER) AS longest_gap,
  CAST(datediff('month', min(period), max(period)) + 1 - count(DISTINCT period) AS INTEGER) AS months_absent
FROM s GROUP BY region, service
