-- Sliding 60 s bursts above 100 per type with 30 s of allowed lateness.
WITH ev AS (SELECT * FROM interactions WHERE ts_s IS NOT NULL),
marked AS (
  SELECT *, ts_s - ((ts_s % 60) + 60) % 60 AS ws,
         max(ts_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM ev),
pairs AS (SELECT marked.*, ts_s - i AS s FROM marked, range(60) r(i))
SELECT s AS window_start, s + 60 AS window_end, type, count(*) AS cnt
FROM pairs WHERE wm IS NULL OR wm < s + 90 GROUP BY 1, 2, 3 HAVING count(*) > 100
