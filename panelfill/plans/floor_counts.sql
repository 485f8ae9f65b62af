SELECT period, count(*) AS n FROM train WHERE cases = 1 GROUP BY period
