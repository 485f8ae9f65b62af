WITH placed AS (
  SELECT row_id, region, service, split, unit_cost, year(period) * 12 + month(period) AS m,
    row_number() OVER (PARTITION BY region, service ORDER BY period, row_id) AS i, count(*) OVER (PARTITION BY region, service) AS n
  FROM panel
),
sides AS (
  SELECT a.*, max_by(b.unit_cost, b.i) FILTER (b.i < a.i) AS p, max(b.i) FILTER (b.i < a.i) AS p_at,
    min_by(b.unit_cost, b.i) FILTER (b.i > a.i) AS q, min(b.i) FILTER (b.i > a.i) AS q_at, min(abs(a.m - b.m)) AS reach
  FROM placed a LEFT JOIN placed b
    ON b.region = a.region AND b.service = a.service AND b.unit_cost IS NOT NULL AND b.i <> a.i
  GROUP BY ALL
),
predicted AS (
  SELECT *, (coalesce(p, CASE WHEN q_at < n THEN q END) + coalesce(q, CASE WHEN p_at > 1 THEN p END)) / 2 AS predict_unit_cost
  FROM sides
),
errors AS (
  SELECT service, reach, unit_cost / predict_unit_cost AS ratio FROM predicted
  WHERE split = 'Train' AND unit_cost IS NOT NULL AND predict_unit_cost > 0
),
near AS (
  SELECT service, reach, count(*) AS k, quantile_cont(ratio, 0.05) AS low, quantile_cont(ratio, 0.95) AS high
  FROM errors GROUP BY service, reach HAVING count(*) >= 20
),
overall AS (
  SELECT service, count(*) AS k, quantile_cont(ratio, 0.05) AS low, quantile_cont(ratio, 0.95) AS high FROM errors GROUP BY service
)
SELECT row_id, predict_unit_cost, CAST(t.reach AS INTEGER) AS reach, predict_unit_cost * coalesce(near.low, o.low) AS low_unit_cost,
  predict_unit_cost * coalesce(near.high, o.high) AS high_unit_cost,
  CASE WHEN predict_unit_cost IS NULL THEN 0 ELSE coalesce(near.k, o.k, 0) END AS n_errors
FROM predicted t LEFT JOIN near ON near.service = t.service AND near.reach = t.reach LEFT JOIN overall o ON o.service = t.service
WHERE split = 'Test'
