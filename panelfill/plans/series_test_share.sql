SELECT region, service, n_train, n_test, n_test / (n_train + n_test) AS test_share
FROM (
  SELECT region, service, count(*) FILTER (WHERE split = 'Train') AS n_train,
    count(*) FILTER (WHERE split = 'Test') AS n_test
  FROM panel GROUP BY region, service
) WHERE n_train > 0 AND n_test > 0
