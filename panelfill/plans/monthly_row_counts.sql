SELECT period, split, count(*) AS n FROM panel GROUP BY period, split
