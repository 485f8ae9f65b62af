WITH f AS (
  SELECT row_id, region, service, period, split,
    lead(cases) OVER w AS cf, lead(unit_cost) OVER w AS uf
  FROM panel WINDOW w AS (PARTITION BY region, service ORDER BY period, row_id)
),
g AS (
  SELECT row_id, split,
    last_value(cf IGNORE NULLS) OVER w AS predict_case,
    last_value(uf IGNORE NULLS) OVER w AS predict_unit_cost
  FROM f WINDOW w AS (PARTITION BY region, service ORDER BY period, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT row_id, predict_case, predict_unit_cost FROM g
WHERE split = 'Train' AND predict_case IS NOT NULL AND predict_unit_cost IS NOT NULL
