SELECT region, period, service, signature, n, members, cases,
  CASE WHEN members <> 0 THEN cases / members END AS case_ratio,
  unit_cost, CASE WHEN cases <> 0 THEN unit_cost / cases END AS cost_per_case
FROM (
  SELECT region, period, service, concat_ws('|', coalesce(CAST(a AS VARCHAR), 'NA'), coalesce(CAST(b AS VARCHAR), 'NA'), coalesce(CAST(c AS VARCHAR), 'NA'), coalesce(CAST(cb AS VARCHAR), 'NA'), coalesce(CAST(d AS VARCHAR), 'NA'), coalesce(CAST(ds AS VARCHAR), 'NA'), coalesce(CAST(gd AS VARCHAR), 'NA'), coalesce(CAST(hd AS VARCHAR), 'NA'), coalesce(CAST(i1 AS VARCHAR), 'NA'), coalesce(CAST(i2 AS VARCHAR), 'NA'), coalesce(CAST(i3 AS VARCHAR), 'NA'), coalesce(CAST(i4 AS VARCHAR), 'NA'), coalesce(CAST(kb AS VARCHAR), 'NA'), coalesce(CAST(kc AS VARCHAR), 'NA'), coalesce(CAST(kg AS VARCHAR), 'NA'), coalesce(CAST(ki AS VARCHAR), 'NA'), coalesce(CAST(kj AS VARCHAR), 'NA'), coalesce(CAST(kk AS VARCHAR), 'NA'), coalesce(CAST(kl AS VARCHAR), 'NA'), coalesce(CAST(km AS VARCHAR), 'NA'), coalesce(CAST(ko AS VARCHAR), 'NA'), coalesce(CAST(kp AS VARCHAR), 'NA'), coalesce(CAST(kt AS VARCHAR), 'NA'), coalesce(CAST(ku AS VARCHAR), 'NA'), coalesce(CAST(s AS VARCHAR), 'NA'), coalesce(CAST(sa AS VARCHAR), 'NA'), coalesce(CAST(sb AS VARCHAR), 'NA'), coalesce(CAST(sc AS VARCHAR), 'NA'), coalesce(CAST(sd AS VARCHAR), 'NA')) AS signature,
    count(*) AS n, sum(members) AS members, sum(cases) AS cases, sum(unit_cost) AS unit_cost
  FROM train GROUP BY ALL
)
