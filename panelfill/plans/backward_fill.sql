SELECT row_id,
  first_value(cases IGNORE NULLS) OVER w AS cases_bfill,
  first_value(unit_cost IGNORE NULLS) OVER w AS unit_cost_bfill
FROM panel
WINDOW w AS (PARTITION BY region, service ORDER BY period, row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
