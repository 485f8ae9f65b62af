SELECT t.row_id, m.predict_case, m.predict_unit_cost
FROM train t JOIN (
  SELECT region, median(cases) AS predict_case, median(unit_cost) AS predict_unit_cost
  FROM train GROUP BY region
) m USING (region)
