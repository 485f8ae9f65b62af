SELECT CAST(row_number() OVER (ORDER BY region, service, period, row_id) AS INTEGER) AS rank,
  row_id, region, service, period, split
FROM panel
ORDER BY region, service, period, row_id
LIMIT 5
