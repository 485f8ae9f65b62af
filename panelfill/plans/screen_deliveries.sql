WITH d AS (
  SELECT *, row_number() OVER () AS id, count(*) OVER (PARTITION BY row_id, loaded_at) AS n_same
  FROM (SELECT *, count(*) AS copies FROM obs_norm GROUP BY ALL)
),
spans AS (
  SELECT *, (SELECT min(l.loaded_at) FROM d l WHERE l.row_id = v.row_id AND l.loaded_at > v.loaded_at) AS valid_to
  FROM d v WHERE n_same = 1
),
judged AS (
  SELECT d.id, count(s.cases) AS n, avg(s.cases) AS mean, stddev_samp(s.cases) AS deviation
  FROM d JOIN spans s ON s.region = d.region AND s.service = d.service AND s.row_id <> d.row_id
    AND s.loaded_at < d.loaded_at AND (s.valid_to IS NULL OR s.valid_to >= d.loaded_at)
  WHERE d.cases IS NOT NULL GROUP BY d.id HAVING count(s.cases) >= 2
),
restated AS (
  SELECT DISTINCT d.id FROM d JOIN spans s ON s.row_id = d.row_id
    AND s.loaded_at < d.loaded_at AND (s.valid_to IS NULL OR s.valid_to >= d.loaded_at)
  WHERE s.cases IS DISTINCT FROM d.cases OR s.unit_cost IS DISTINCT FROM d.unit_cost
)
SELECT source_file, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct,
  count(*) FILTER (loaded_at = (SELECT min(l.loaded_at) FROM d l WHERE l.row_id = d.row_id)) AS n_new,
  count(r.id) AS n_restated, count(*) FILTER (n_same > 1) AS n_conflicting, count(j.id) AS n_judged,
  count(*) FILTER (abs(cases - mean) >= 2 * deviation) AS n_outliers
FROM d LEFT JOIN judged j USING (id) LEFT JOIN restated r USING (id)
GROUP BY source_file
