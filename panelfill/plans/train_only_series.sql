SELECT region, service, count(*) FILTER (WHERE split = 'Train') AS n_train
FROM panel GROUP BY region, service
HAVING count(*) FILTER (WHERE split = 'Train') > 0 AND count(*) FILTER (WHERE split = 'Test') = 0
