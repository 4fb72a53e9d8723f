-- Minute bursts above 100 per type with a watermark trailing by 30 s.
WITH ev AS (SELECT * FROM interactions WHERE ts_s IS NOT NULL),
marked AS (
  SELECT *, ts_s - ((ts_s % 60) + 60) % 60 AS ws,
         max(ts_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM ev)
SELECT ws AS window_start, ws + 60 AS window_end, type, count(*) AS cnt
FROM marked WHERE wm IS NULL OR wm - 30 < ws + 60 GROUP BY 1, 2, 3 HAVING count(*) > 100
