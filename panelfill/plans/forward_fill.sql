SELECT row_id,
  last_value(cases IGNORE NULLS) OVER w AS cases_ffill,
  last_value(unit_cost IGNORE NULLS) OVER w AS unit_cost_ffill
FROM panel
WINDOW w AS (PARTITION BY region, service ORDER BY period, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
