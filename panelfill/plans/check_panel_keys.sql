WITH claims AS (
  SELECT row_id, region, service, period, max(o) AS o, max(m) AS m FROM (
    SELECT row_id, region, service, period, 1 AS o, 0 AS m FROM observed_months
    UNION ALL
    SELECT row_id, region, service, period, 0, 1 FROM missing_months
  ) GROUP BY ALL
)
SELECT region, service, period, count(*) AS n_row_ids, CAST(sum(o) AS BIGINT) AS n_observed,
  CAST(sum(m) AS BIGINT) AS n_missing
FROM claims GROUP BY region, service, period HAVING count(*) >= 2
