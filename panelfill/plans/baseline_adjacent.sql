WITH adj AS (
  SELECT row_id, split,
    lag(cases) OVER w AS cl, lead(cases) OVER w AS cr,
    lag(unit_cost) OVER w AS ul, lead(unit_cost) OVER w AS ur
  FROM panel WINDOW w AS (PARTITION BY region, service ORDER BY period, row_id)
)
SELECT row_id,
  CASE WHEN cl IS NOT NULL AND cr IS NOT NULL THEN (cl + cr) / 2 ELSE coalesce(cl, cr) END AS predict_case,
  CASE WHEN ul IS NOT NULL AND ur IS NOT NULL THEN (ul + ur) / 2 ELSE coalesce(ul, ur) END AS predict_unit_cost
FROM adj WHERE split = 'Test'
