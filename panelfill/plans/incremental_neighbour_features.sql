SELECT row_id,
  last_value(cases IGNORE NULLS) OVER wb AS cases_prev,
  CAST(datediff('month', last_value(CASE WHEN cases IS NOT NULL THEN period END IGNORE NULLS) OVER wb, period) AS INTEGER)
    AS cases_prev_age,
  first_value(cases IGNORE NULLS) OVER wa AS cases_next,
  CAST(datediff('month', first_value(CASE WHEN cases IS NOT NULL THEN period END IGNORE NULLS) OVER wa, period) AS INTEGER)
    AS cases_next_age
FROM panel
WINDOW wb AS (PARTITION BY region, service ORDER BY period, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       wa AS (PARTITION BY region, service ORDER BY period, row_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
