WITH sib AS (
  SELECT region, period, service, max(cases) AS cases, max(unit_cost) AS unit_cost
  FROM panel WHERE split = 'Train' GROUP BY region, period, service
),
raw AS (
  SELECT p.row_id, p.region, p.service, p.period, s.cases AS c_sib, s.unit_cost AS u_sib
  FROM panel p LEFT JOIN sib s
    ON s.region = p.region AND s.period = p.period
   AND s.service = CASE p.service WHEN 30 THEN 40 WHEN 40 THEN 30 END
)
SELECT row_id,
  last_value(c_sib IGNORE NULLS) OVER w AS cases_sib,
  last_value(u_sib IGNORE NULLS) OVER w AS unit_cost_sib,
  CAST(datediff('month', last_value(CASE WHEN c_sib IS NOT NULL THEN period END IGNORE NULLS) OVER w, period) AS INTEGER)
    AS cases_sib_age
FROM raw
WINDOW w AS (PARTITION BY region, service ORDER BY period, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
