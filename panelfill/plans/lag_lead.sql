SELECT row_id,
  lag(members) OVER w AS members_prev_row, lead(members) OVER w AS members_next_row,
  lag(cases) OVER w AS cases_prev_row, lead(cases) OVER w AS cases_next_row,
  lag(unit_cost) OVER w AS unit_cost_prev_row, lead(unit_cost) OVER w AS unit_cost_next_row
FROM panel
WINDOW w AS (PARTITION BY region, service ORDER BY period, row_id)
