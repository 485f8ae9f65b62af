WITH filled AS (
  SELECT p.region, p.service, p.period, p.members,
    coalesce(p.cases, CASE WHEN p.split = 'Test' THEN r.predict_case END) AS cases,
    coalesce(p.unit_cost, CASE WHEN p.split = 'Test' THEN r.predict_unit_cost END) AS unit_cost
  FROM panel p LEFT JOIN (SELECT * FROM predictions WHERE run_name = 'trees_v2') r USING (row_id)
  QUALIFY row_number() OVER (PARTITION BY p.region, p.service, p.period ORDER BY p.row_id DESC) = 1
),
pairs AS (
  SELECT n.region, n.service, year(n.period) AS year, o.members AS m0, n.members AS m1, o.cases / o.members AS u0,
    n.cases / n.members AS u1, o.unit_cost AS c0, n.unit_cost AS c1
  FROM filled n JOIN filled o ON o.region = n.region AND o.service = n.service AND o.period = n.period - INTERVAL 12 MONTH
  WHERE n.members > 0 AND o.members > 0 AND n.cases + o.cases + n.unit_cost + o.unit_cost IS NOT NULL
)
SELECT region, service, year, count(*) AS n_pairs, round(sum(m0 * u0 * c0)) AS cost_before, round(sum(m1 * u1 * c1)) AS cost_after,
  round(sum((m1 - m0) * (2 * u0 * c0 + u1 * c0 + u0 * c1 + 2 * u1 * c1) / 6)) AS members_effect,
  round(sum((u1 - u0) * (2 * m0 * c0 + m1 * c0 + m0 * c1 + 2 * m1 * c1) / 6)) AS usage_effect,
  round(sum((c1 - c0) * (2 * m0 * u0 + m1 * u0 + m0 * u1 + 2 * m1 * u1) / 6)) AS unit_cost_effect
FROM pairs GROUP BY region, service, year
