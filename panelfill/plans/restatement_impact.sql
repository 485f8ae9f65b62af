WITH per_time AS (
  SELECT row_id, loaded_at, count(*) AS k, max(period) AS period, max(service) AS service, max(cases) AS cases
  FROM (SELECT DISTINCT * FROM obs_norm) GROUP BY row_id, loaded_at
),
ends AS (
  SELECT row_id, count(*) AS versions, min(loaded_at) AS first_loaded, max(loaded_at) AS latest_loaded
  FROM per_time GROUP BY row_id
),
cells AS (
  SELECT e.row_id, l.period, l.service, e.versions,
    CASE WHEN f.k = 1 THEN f.cases END AS first_cases,
    CASE WHEN l.k = 1 THEN l.cases END AS latest_cases
  FROM ends e
  JOIN per_time f ON f.row_id = e.row_id AND f.loaded_at = e.first_loaded
  JOIN per_time l ON l.row_id = e.row_id AND l.loaded_at = e.latest_loaded
)
SELECT period, service, sum(first_cases) AS first_total_cases, sum(latest_cases) AS current_total_cases,
  sum(latest_cases) - sum(first_cases) AS cases_change, count(*) FILTER (WHERE versions >= 2) AS n_restated
FROM cells GROUP BY period, service
