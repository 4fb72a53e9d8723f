-- Sliding 60 s bursts above 100 per type counting every event.
SELECT ts_s - i AS window_start, ts_s - i + 60 AS window_end, type, count(*) AS cnt
FROM interactions, range(60) r(i) WHERE ts_s IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 100
