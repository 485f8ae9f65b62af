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
)
SELECT row_id, (c_prev + coalesce(c_next, 1.0)) / 2 AS predict_case,
  (u_prev + coalesce(u_next, 1.0)) / 2 AS predict_unit_cost
FROM nb WHERE split = 'Train'
