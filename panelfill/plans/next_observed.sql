SELECT row_id,
  first_value(cases IGNORE NULLS) OVER w AS cases_next,
  first_value(unit_cost IGNORE NULLS) OVER w AS unit_cost_next,
  CAST(datediff('month', first_value(CASE WHEN cases IS NOT NULL THEN period END IGNORE NULLS) OVER w, period) AS INTEGER)
    AS cases_next_age
FROM panel
WINDOW w AS (PARTITION BY region, service ORDER BY period, row_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
