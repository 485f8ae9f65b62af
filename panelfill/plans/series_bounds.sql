SELECT row_id, region, service, period, first_period, last_period, period = last_period AS at_end
FROM (
  SELECT *, min(period) OVER (PARTITION BY region, service) AS first_period,
    max(period) OVER (PARTITION BY region, service) AS last_period
  FROM train
)
WHERE cases = 1
