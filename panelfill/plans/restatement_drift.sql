WITH per_time AS (
  SELECT row_id, loaded_at, count(*) AS k, max(period) AS period, max(cases) AS cases, max(unit_cost) AS unit_cost
  FROM (SELECT DISTINCT * FROM obs_norm) GROUP BY row_id, loaded_at
),
ends AS (
  SELECT row_id, count(*) AS versions, min(loaded_at) AS first_loaded, max(loaded_at) AS latest_loaded
  FROM per_time GROUP BY row_id HAVING count(*) >= 2
)
SELECT e.row_id, l.period, e.first_loaded, e.latest_loaded, e.versions,
  f.cases AS first_cases, l.cases AS latest_cases, f.unit_cost AS first_unit_cost, l.unit_cost AS latest_unit_cost,
  l.cases - f.cases AS cases_change
FROM ends e
JOIN per_time f ON f.row_id = e.row_id AND f.loaded_at = e.first_loaded AND f.k = 1
JOIN per_time l ON l.row_id = e.row_id AND l.loaded_at = e.latest_loaded AND l.k = 1
