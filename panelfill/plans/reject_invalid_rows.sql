WITH latest AS (
  SELECT DISTINCT * FROM obs_norm QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY row_id)
),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY row_id) AS k FROM latest
)
SELECT DISTINCT * FROM (
  SELECT 'observed_months' AS source, row_id, 'conflicting_versions' AS reason FROM counted WHERE k > 1
  UNION ALL
  SELECT 'observed_months', row_id, 'missing_measure' FROM counted WHERE k = 1 AND (cases IS NULL OR unit_cost IS NULL)
  UNION ALL
  SELECT 'observed_months', row_id, 'no_sibling' FROM observed_months WHERE service NOT IN (30, 40)
  UNION ALL
  SELECT 'missing_months', row_id, 'no_sibling' FROM missing_months WHERE service NOT IN (30, 40)
  UNION ALL
  SELECT 'missing_months', m.row_id, 'split_overlap' FROM missing_months m
  WHERE EXISTS (SELECT 1 FROM observed_months o
                WHERE o.region = m.region AND o.service = m.service AND o.period = m.period)
)
