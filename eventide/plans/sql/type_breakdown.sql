-- Histogram of types per clock minute and acting user.
SELECT ts_s - ((ts_s % 60) + 60) % 60 AS window_start, ts_s - ((ts_s % 60) + 60) % 60 + 60 AS window_end,
       user_a, type, count(*) AS cnt
FROM interactions WHERE ts_s IS NOT NULL GROUP BY 1, 2, 3, 4
