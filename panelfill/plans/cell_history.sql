WITH loads AS (
  SELECT *, count(*) OVER (PARTITION BY row_id, loaded_at) AS n_same FROM (SELECT DISTINCT * FROM obs_norm)
),
spans AS (
  SELECT *, (SELECT min(l.loaded_at) FROM loads l WHERE l.row_id = v.row_id AND l.loaded_at > v.loaded_at) AS valid_to
  FROM loads v WHERE n_same = 1
),
texts AS (
  SELECT *, CAST(row(*COLUMNS(* EXCLUDE (loaded_at, source_file, n_same, valid_to))) AS VARCHAR) AS body FROM spans
)
SELECT row_id, loaded_at AS valid_from, valid_to, * EXCLUDE (row_id, loaded_at, valid_to, n_same, body, source_file), source_file,
  body <> lag(body) OVER (PARTITION BY row_id ORDER BY loaded_at) AS changed
FROM texts
