SELECT period, n_train, n_test, n_test / (n_test + n_train) AS test_ratio
FROM (
  SELECT period,
    nullif(count(*) FILTER (WHERE split = 'Train'), 0) AS n_train,
    nullif(count(*) FILTER (WHERE split = 'Test'), 0) AS n_test
  FROM panel GROUP BY period
)
