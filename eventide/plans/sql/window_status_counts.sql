-- On-time, late and dropped events per minute and type, 30 s lateness.
WITH ev AS (SELECT * FROM interactions WHERE ts_s IS NOT NULL),
marked AS (
  SELECT *, ts_s - ((ts_s % 60) + 60) % 60 AS ws,
         max(ts_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM ev)
SELECT ws AS window_start, ws + 60 AS window_end, type,
       count(*) FILTER (WHERE wm IS NULL OR wm < ws + 60) AS n_on_time,
       count(*) FILTER (WHERE wm >= ws + 60 AND wm < ws + 90) AS n_late,
       count(*) FILTER (WHERE wm >= ws + 90) AS n_dropped
FROM marked GROUP BY 1, 2, 3
