-- Minute bursts above 100 per type with the number of acting users, the busiest user, its count and share.
WITH ev AS (SELECT * FROM interactions WHERE ts_s IS NOT NULL),
per_user AS (
  SELECT ts_s - ((ts_s % 60) + 60) % 60 AS ws, type, user_a, count(*) AS n FROM ev GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY ws, type) AS cnt, count(*) OVER (PARTITION BY ws, type) AS n_users,
         row_number() OVER (PARTITION BY ws, type ORDER BY n DESC, user_a ASC NULLS LAST) AS rn
  FROM per_user)
SELECT ws AS window_start, ws + 60 AS window_end, type, cnt, n_users, user_a AS top_user, n AS top_user_cnt,
       n / cnt AS top_share
FROM ranked WHERE rn = 1 AND cnt > 100
