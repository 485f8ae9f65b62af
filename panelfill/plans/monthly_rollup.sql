SELECT period, service, total_cases, total_cost,
  CASE WHEN total_cases <> 0 THEN total_cost / total_cases END AS avg_cost, regions,
  CASE WHEN regions <> 0 THEN total_cases / regions END AS case_per_region,
  CASE WHEN regions <> 0 THEN total_cost / regions END AS cost_per_region
FROM (
  SELECT period, service, sum(cases) AS total_cases, sum(unit_cost * cases) AS total_cost,
    count(DISTINCT region) AS regions
  FROM train GROUP BY period, service
)
