SELECT 'members' AS "column", count(members) AS n, count(*) - count(members) AS n_null, avg(members) AS mean,
  stddev_samp(members) AS stddev, CAST(min(members) AS DOUBLE) AS min, quantile_cont(members, 0.25) AS p25,
  quantile_cont(members, 0.5) AS p50, quantile_cont(members, 0.75) AS p75, CAST(max(members) AS DOUBLE) AS max FROM train
UNION ALL
SELECT 'cases' AS "column", count(cases) AS n, count(*) - count(cases) AS n_null, avg(cases) AS mean,
  stddev_samp(cases) AS stddev, CAST(min(cases) AS DOUBLE) AS min, quantile_cont(cases, 0.25) AS p25,
  quantile_cont(cases, 0.5) AS p50, quantile_cont(cases, 0.75) AS p75, CAST(max(cases) AS DOUBLE) AS max FROM train
UNION ALL
SELECT 'unit_cost' AS "column", count(unit_cost) AS n, count(*) - count(unit_cost) AS n_null, avg(unit_cost) AS mean,
  stddev_samp(unit_cost) AS stddev, CAST(min(unit_cost) AS DOUBLE) AS min, quantile_cont(unit_cost, 0.25) AS p25,
  quantile_cont(unit_cost, 0.5) AS p50, quantile_cont(unit_cost, 0.75) AS p75, CAST(max(unit_cost) AS DOUBLE) AS max FROM train
