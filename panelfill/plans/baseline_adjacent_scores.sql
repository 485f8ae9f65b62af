WITH tr AS (
  SELECT row_id, cases, unit_cost,
    lag(cases) OVER w AS cl, lead(cases) OVER w AS cr, lag(unit_cost) OVER w AS ul, lead(unit_cost) OVER w AS ur
  FROM panel WHERE split = 'Train' WINDOW w AS (PARTITION BY region, service ORDER BY period, row_id)
),
al AS (
  SELECT row_id, split, cases, unit_cost,
    lag(cases) OVER w AS cl, lead(cases) OVER w AS cr, lag(unit_cost) OVER w AS ul, lead(unit_cost) OVER w AS ur
  FROM panel WINDOW w AS (PARTITION BY region, service ORDER BY period, row_id)
),
pred AS (
  SELECT 'train_only' AS variant, cases, unit_cost,
    CASE WHEN cl IS NOT NULL AND cr IS NOT NULL THEN (cl + cr) / 2 ELSE coalesce(cl, cr) END AS pc,
    CASE WHEN ul IS NOT NULL AND ur IS NOT NULL THEN (ul + ur) / 2 ELSE coalesce(ul, ur) END AS pu
  FROM tr
  UNION ALL
  SELECT 'all_rows', cases, unit_cost,
    CASE WHEN cl IS NOT NULL AND cr IS NOT NULL THEN (cl + cr) / 2 ELSE coalesce(cl, cr) END,
    CASE WHEN ul IS NOT NULL AND ur IS NOT NULL THEN (ul + ur) / 2 ELSE coalesce(ul, ur) END
  FROM al WHERE split = 'Train'
),
long AS (
  SELECT variant, 'cases' AS measure, cases AS a, pc AS p FROM pred WHERE pc IS NOT NULL AND pu IS NOT NULL
  UNION ALL
  SELECT variant, 'unit_cost', unit_cost, pu FROM pred WHERE pc IS NOT NULL AND pu IS NOT NULL
)
SELECT variant, measure, count(*) FILTER (WHERE a IS NOT NULL AND p IS NOT NULL) AS n,
  count(*) FILTER (WHERE a IS NOT NULL AND p IS NOT NULL AND a = 0) AS n_zero,
  100 * avg(abs(a - p) / abs(a)) FILTER (WHERE a IS NOT NULL AND p IS NOT NULL AND a <> 0) AS mape,
  avg(abs(a - p)) FILTER (WHERE a IS NOT NULL AND p IS NOT NULL) AS mae
FROM long GROUP BY variant, measure
