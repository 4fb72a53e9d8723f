-- Minute bursts above 100 per type counting every event, next to the count with repeated interactions once.
WITH ev AS (SELECT * FROM interactions WHERE ts_s IS NOT NULL),
copies AS (
  SELECT ts_s - ((ts_s % 60) + 60) % 60 AS ws, user_a, user_b, ts_s, type, count(*) AS n
  FROM ev GROUP BY 1, 2, 3, 4, 5),
per_window AS (
  SELECT ws, type, sum(n) AS cnt, count(*) AS distinct_cnt FROM copies GROUP BY ws, type)
SELECT ws AS window_start, ws + 60 AS window_end, type, cnt, distinct_cnt,
       cnt - distinct_cnt AS repeated, distinct_cnt > 100 AS burst_after_dedup
FROM per_window WHERE cnt > 100
