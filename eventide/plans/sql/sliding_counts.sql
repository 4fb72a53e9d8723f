-- Events per type in each 60 s window sliding by 1 s, nothing dropped.
SELECT ts_s - i AS window_start, ts_s - i + 60 AS window_end, type, count(*) AS cnt
FROM interactions, range(60) r(i) WHERE ts_s IS NOT NULL GROUP BY 1, 2, 3
