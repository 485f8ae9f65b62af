WITH tr AS (
  SELECT row_id, lag(cases) OVER w AS l, lead(cases) OVER w AS r
  FROM panel WHERE split = 'Train' WINDOW w AS (PARTITION BY region, service ORDER BY period, row_id)
),
al AS (
  SELECT row_id, split, cases, lag(cases) OVER w AS l, lead(cases) OVER w AS r
  FROM panel WINDOW w AS (PARTITION BY region, service ORDER BY period, row_id)
),
both_ AS (
  SELECT al.row_id, al.cases,
    CASE WHEN tr.l IS NOT NULL AND tr.r IS NOT NULL THEN (tr.l + tr.r) / 2 ELSE coalesce(tr.l, tr.r) END AS predict_case_train,
    CASE WHEN al.l IS NOT NULL AND al.r IS NOT NULL THEN (al.l + al.r) / 2 ELSE coalesce(al.l, al.r) END AS predict_case_all
  FROM al JOIN tr USING (row_id)
  WHERE al.split = 'Train' AND al.cases IS NOT NULL
)
SELECT row_id, cases, predict_case_train, predict_case_all,
  CASE WHEN cases <> 0 THEN abs(cases - predict_case_train) / abs(cases) END AS pe_train,
  CASE WHEN cases <> 0 THEN abs(cases - predict_case_all) / abs(cases) END AS pe_all
FROM both_
