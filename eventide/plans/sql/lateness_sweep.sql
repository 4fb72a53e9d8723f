-- Final minute counts per type for several allowed latenesses.
WITH ev AS (SELECT * FROM interactions WHERE ts_s IS NOT NULL),
marked AS (
  SELECT *, ts_s - ((ts_s % 60) + 60) % 60 AS ws,
         max(ts_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM ev)
SELECT CAST(l.L AS INTEGER) AS lateness_s, ws AS window_start, ws + 60 AS window_end, type, count(*) AS cnt
FROM marked, (VALUES (0), (30), (60), (180)) l(L)
WHERE wm IS NULL OR wm < ws + 60 + l.L GROUP BY 1, 2, 3, 4
