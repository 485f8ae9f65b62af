WITH s AS (
  SELECT row_id, region, service, split, unit_cost,
    row_number() OVER (PARTITION BY region, service ORDER BY period, row_id) AS rn,
    count(*) OVER (PARTITION BY region, service) AS n_rows,
    last_value(unit_cost IGNORE NULLS) OVER (PARTITION BY region, service ORDER BY period, row_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p0,
    first_value(unit_cost IGNORE NULLS) OVER (PARTITION BY region, service ORDER BY period, row_id
      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS n0,
    first_value(unit_cost IGNORE NULLS) OVER (PARTITION BY region, service ORDER BY period, row_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_known,
    last_value(unit_cost IGNORE NULLS) OVER (PARTITION BY region, service ORDER BY period, row_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_known
  FROM panel
),
pos AS (
  SELECT *,
    min(CASE WHEN unit_cost IS NOT NULL THEN rn END) OVER (PARTITION BY region, service) AS first_pos,
    max(CASE WHEN unit_cost IS NOT NULL THEN rn END) OVER (PARTITION BY region, service) AS last_pos
  FROM s
)
SELECT row_id,
  (coalesce(p0, CASE WHEN first_pos < n_rows THEN first_known END)
   + coalesce(n0, CASE WHEN last_pos > 1 THEN last_known END)) / 2 AS predict_unit_cost
FROM pos
WHERE split = 'Test'
