-- Events per type by seconds behind the watermark on arrival.
WITH ev AS (SELECT * FROM interactions WHERE ts_s IS NOT NULL),
marked AS (
  SELECT *, max(ts_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM ev)
SELECT type,
       CASE WHEN wm IS NULL OR wm - ts_s <= 0 THEN 'on_pace'
            WHEN wm - ts_s <= 30 THEN '1-30'
            WHEN wm - ts_s <= 60 THEN '31-60'
            WHEN wm - ts_s <= 180 THEN '61-180'
            ELSE '181+' END AS lag_bucket,
       count(*) AS n_events
FROM marked GROUP BY 1, 2
