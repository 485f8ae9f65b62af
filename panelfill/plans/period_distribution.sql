SELECT period, min(cases) AS cases_min, max(cases) AS cases_max, median(cases) AS cases_median,
  avg(cases) AS cases_mean
FROM train GROUP BY period
