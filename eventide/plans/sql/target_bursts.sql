-- Target users receiving more than 100 interactions in a clock minute.
SELECT ts_s - ((ts_s % 60) + 60) % 60 AS window_start, ts_s - ((ts_s % 60) + 60) % 60 + 60 AS window_end,
       user_b, count(*) AS cnt
FROM interactions WHERE ts_s IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 100
