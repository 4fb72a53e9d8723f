-- Minute bursts above 100 per type counting every event.
SELECT ts_s - ((ts_s % 60) + 60) % 60 AS window_start, ts_s - ((ts_s % 60) + 60) % 60 + 60 AS window_end,
       type, count(*) AS cnt
FROM interactions WHERE ts_s IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 100
