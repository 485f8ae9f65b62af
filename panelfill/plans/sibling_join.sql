WITH sib AS (
  SELECT region, period, service, max(cases) AS cases, max(unit_cost) AS unit_cost
  FROM panel WHERE split = 'Train' GROUP BY region, period, service
)
SELECT p.row_id, s.cases AS cases_sib, s.unit_cost AS unit_cost_sib
FROM panel p LEFT JOIN sib s
  ON s.region = p.region AND s.period = p.period
 AND s.service = CASE p.service WHEN 30 THEN 40 WHEN 40 THEN 30 END
