SELECT p.row_id, p.split,
  coalesce(p.cases, CASE WHEN p.split = 'Test' THEN r.predict_case END) AS cases,
  coalesce(p.unit_cost, CASE WHEN p.split = 'Test' THEN r.predict_unit_cost END) AS unit_cost
FROM panel p LEFT JOIN (SELECT * FROM predictions WHERE run_name = 'trees_v2') r USING (row_id)
