SELECT row_id,
  last_value(cases IGNORE NULLS) OVER w AS cases_prev,
  last_value(unit_cost IGNORE NULLS) OVER w AS unit_cost_prev,
  CAST(datediff('month', last_value(CASE WHEN cases IS NOT NULL THEN period END IGNORE NULLS) OVER w, period) AS INTEGER)
    AS cases_prev_age
FROM panel
WINDOW w AS (PARTITION BY region, service ORDER BY period, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
