SELECT region, period, 'members' AS metric, avg(members) AS val, CAST(NULL AS VARCHAR) AS split
FROM panel GROUP BY region, period
UNION ALL
SELECT region, period, 'cases_' || CAST(service AS VARCHAR), cases, split
FROM panel WHERE service IN (30, 40)
