WITH s AS (
  SELECT row_id, cases, lag(cases) OVER w AS l, lead(cases) OVER w AS r
  FROM train WINDOW w AS (PARTITION BY region, service ORDER BY period, row_id)
),
p AS (
  SELECT row_id, cases,
    CASE WHEN l IS NOT NULL AND r IS NOT NULL THEN (l + r) / 2 ELSE coalesce(l, r) END AS predict_case
  FROM s
),
e AS (
  SELECT *, abs(cases - predict_case) / abs(cases) AS pe_case FROM p
  WHERE predict_case IS NOT NULL AND cases IS NOT NULL AND cases <> 0
)
SELECT CAST(row_number() OVER (ORDER BY pe_case DESC, row_id) AS INTEGER) AS rank, row_id, cases, predict_case, pe_case
FROM e ORDER BY pe_case DESC, row_id LIMIT 100
