WITH nb AS (
  SELECT *,
    coalesce(c_p0, CASE WHEN c_first_pos < n_rows THEN c_first END) AS c_prev,
    coalesce(u_p0, CASE WHEN u_first_pos < n_rows THEN u_first END) AS u_prev,
    c_n0 AS c_next, u_n0 AS u_next
  FROM (
    SELECT *,
      min(CASE WHEN cases IS NOT NULL THEN rn END) OVER (PARTITION BY region, service) AS c_first_pos,
      min(CASE WHEN unit_cost IS NOT NULL THEN rn END) OVER (PARTITION BY region, service) AS u_first_pos
    FROM (
      SELECT *,
        row_number() OVER (PARTITION BY region, service ORDER BY period, row_id) AS rn,
        count(*) OVER (PARTITION BY region, service) AS n_rows,
        last_value(cases IGNORE NULLS) OVER w_before AS c_p0,
        last_value(unit_cost IGNORE NULLS) OVER w_before AS u_p0,
        first_value(cases IGNORE NULLS) OVER w_after AS c_n0,
        first_value(unit_cost IGNORE NULLS) OVER w_after AS u_n0,
        first_value(cases IGNORE NULLS) OVER w_all AS c_first,
        first_value(unit_cost IGNORE NULLS) OVER w_all AS u_first
      FROM panel
      WINDOW w_before AS (PARTITION BY region, service ORDER BY period, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             w_after AS (PARTITION BY region, service ORDER BY period, row_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING),
             w_all AS (PARTITION BY region, service ORDER BY period, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    ) a
  ) b
),
nbf AS (SELECT *, 0 AS fold FROM nb),
long AS (
  SELECT * FROM (
    SELECT fold, 'previous' AS baseline, 'cases' AS measure, cases AS a, c_prev AS p FROM nbf WHERE split = 'Train'
    UNION ALL SELECT fold, 'previous', 'unit_cost', unit_cost, u_prev FROM nbf WHERE split = 'Train'
    UNION ALL SELECT fold, 'previous_override', 'cases', cases,
      CASE WHEN period = DATE '2021-06-01' THEN 1.0 ELSE c_prev END FROM nbf WHERE split = 'Train'
    UNION ALL SELECT fold, 'previous_override', 'unit_cost', unit_cost, u_prev FROM nbf WHERE split = 'Train'
    UNION ALL SELECT fold, 'next', 'cases', cases, coalesce(c_next, 1.0) FROM nbf WHERE split = 'Train'
    UNION ALL SELECT fold, 'next', 'unit_cost', unit_cost, coalesce(u_next, 1.0) FROM nbf WHERE split = 'Train'
    UNION ALL SELECT fold, 'blend', 'cases', cases, (c_prev + coalesce(c_next, 1.0)) / 2 FROM nbf WHERE split = 'Train'
    UNION ALL SELECT fold, 'blend', 'unit_cost', unit_cost, (u_prev + coalesce(u_next, 1.0)) / 2 FROM nbf WHERE split = 'Train'
  )
)
SELECT baseline, measure, count(*) FILTER (WHERE a IS NOT NULL AND p IS NOT NULL) AS n,
  count(*) FILTER (WHERE a IS NOT NULL AND p IS NOT NULL AND a = 0) AS n_zero,
  100 * avg(abs(a - p) / abs(a)) FILTER (WHERE a IS NOT NULL AND p IS NOT NULL AND a <> 0) AS mape,
  avg(abs(a - p)) FILTER (WHERE a IS NOT NULL AND p IS NOT NULL) AS mae
FROM long GROUP BY baseline, measure
