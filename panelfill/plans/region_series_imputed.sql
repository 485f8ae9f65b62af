WITH filled AS (
  SELECT p.*, CASE WHEN p.split = 'Test' THEN r.predict_case ELSE p.cases END AS val
  FROM panel p LEFT JOIN (SELECT * FROM predictions WHERE run_name = 'trees_v2') r USING (row_id)
)
SELECT region, period, 'members' AS metric, avg(members) AS val, CAST(NULL AS VARCHAR) AS split
FROM panel GROUP BY region, period
UNION ALL
SELECT region, period, 'cases_' || CAST(service AS VARCHAR), val, split
FROM filled WHERE service IN (30, 40)
