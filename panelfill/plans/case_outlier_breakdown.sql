WITH m AS (
  SELECT period, split, cases, members, avg(cases) OVER s AS cases_mean, stddev_samp(cases) OVER s AS cases_sd, avg(members) OVER s AS members_mean, stddev_samp(members) OVER s AS members_sd
  FROM panel WINDOW s AS (PARTITION BY region, service)
),
f AS (
  SELECT period, split,
    CASE WHEN cases IS NOT NULL AND cases_mean IS NOT NULL AND cases_sd IS NOT NULL
      THEN cases <= cases_mean - 2 * cases_sd END AS c_lower,
    CASE WHEN cases IS NOT NULL AND cases_mean IS NOT NULL AND cases_sd IS NOT NULL
      THEN cases >= cases_mean + 2 * cases_sd END AS c_upper,
    CASE WHEN members IS NOT NULL AND members_mean IS NOT NULL AND members_sd IS NOT NULL
      THEN members <= members_mean - 2 * members_sd END AS m_lower,
    CASE WHEN members IS NOT NULL AND members_mean IS NOT NULL AND members_sd IS NOT NULL
      THEN members >= members_mean + 2 * members_sd END AS m_upper
  FROM m
)
SELECT c_lower AS is_lower, c_upper AS is_upper, count(*) AS n,
  100 * count(*) / sum(count(*)) OVER () AS pct
FROM f WHERE c_lower IS NOT NULL
GROUP BY c_lower, c_upper
