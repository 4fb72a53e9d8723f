-- Per type: events, events behind the watermark, largest lag, events dropped.
WITH ev AS (SELECT * FROM interactions WHERE ts_s IS NOT NULL),
marked AS (
  SELECT *, ts_s - ((ts_s % 60) + 60) % 60 AS ws,
         max(ts_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM ev)
SELECT type, count(*) AS n_events,
       count(*) FILTER (WHERE wm IS NOT NULL AND ts_s < wm) AS n_behind,
       max(wm - ts_s) FILTER (WHERE wm IS NOT NULL AND ts_s < wm) AS max_lag,
       count(*) FILTER (WHERE wm >= ws + 60) AS n_dropped
FROM marked GROUP BY type
