WITH acting AS (
  SELECT DISTINCT ts_s - ((ts_s % 60) + 60) % 60 AS s, type, user_a
  FROM interactions WHERE ts_s IS NOT NULL
), marked AS (
  SELECT *, s = min(s) OVER (PARTITION BY type, user_a) AS is_new FROM acting
), minutes AS (
  SELECT s, type, count(*) AS n_users, count(*) FILTER (is_new) AS n_new FROM marked GROUP BY ALL
)
SELECT s AS window_start, s + 60 AS window_end, type, n_users, n_new,
       (sum(n_new) OVER (PARTITION BY type ORDER BY s))::BIGINT AS total_users
FROM minutes
