WITH listed AS (
  SELECT *, [a, b, c, cb, d, ds, gd, hd, i1, i2, i3, i4, kb, kc, kg, ki, kj, kk, kl, km, ko, kp, kt, ku, s, sa, sb, sc, sd] AS counts FROM panel
),
known AS (SELECT * FROM listed WHERE list_count(counts) = len(counts)),
marked AS (
  SELECT *, CASE WHEN counts = lag(counts) OVER w THEN 0 ELSE 1 END AS changed
  FROM known WINDOW w AS (PARTITION BY region, service ORDER BY period, row_id)
),
numbered AS (SELECT *, sum(changed) OVER (PARTITION BY region, service ORDER BY period, row_id) AS regime FROM marked),
regimes AS (
  SELECT region, service, regime, min(period) AS first_period, max(period) AS last_period, count(*) AS n_rows,
    min(list_sum(counts)) AS total,
    sum(cases) FILTER (members IS NOT NULL) / nullif(sum(members) FILTER (cases IS NOT NULL), 0) AS case_rate
  FROM numbered GROUP BY region, service, regime
)
SELECT region, service, regime, first_period, last_period, n_rows, total, total - lag(total) OVER w AS total_change,
  case_rate, case_rate - lag(case_rate) OVER w AS rate_change
FROM regimes WINDOW w AS (PARTITION BY region, service ORDER BY regime)
