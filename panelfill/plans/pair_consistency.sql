SELECT region, period, members, count(*) AS n FROM panel GROUP BY region, period, members HAVING count(*) <> 2
