WITH m AS (
  SELECT row_id, cases, members, avg(cases) OVER s AS cases_mean, stddev_samp(cases) OVER s AS cases_sd, avg(members) OVER s AS members_mean, stddev_samp(members) OVER s AS members_sd
  FROM panel WINDOW s AS (PARTITION BY region, service)
),
f AS (
  SELECT *,
    CASE WHEN cases IS NOT NULL AND cases_mean IS NOT NULL AND cases_sd IS NOT NULL
      THEN cases <= cases_mean - 2 * cases_sd END AS cases_lower,
    CASE WHEN cases IS NOT NULL AND cases_mean IS NOT NULL AND cases_sd IS NOT NULL
      THEN cases >= cases_mean + 2 * cases_sd END AS cases_upper,
    CASE WHEN members IS NOT NULL AND members_mean IS NOT NULL AND members_sd IS NOT NULL
      THEN members <= members_mean - 2 * members_sd END AS members_lower,
    CASE WHEN members IS NOT NULL AND members_mean IS NOT NULL AND members_sd IS NOT NULL
      THEN members >= members_mean + 2 * members_sd END AS members_upper
  FROM m
)
SELECT row_id, cases_mean, cases_sd, cases_lower, cases_upper, cases_lower OR cases_upper AS cases_outlier,
  members_mean, members_sd, members_lower, members_upper, members_lower OR members_upper AS members_outlier
FROM f
