-- Recomputed 30 s-lateness minute bursts against the published table.
WITH ev AS (SELECT * FROM interactions WHERE ts_s IS NOT NULL),
marked AS (
  SELECT *, ts_s - ((ts_s % 60) + 60) % 60 AS ws,
         max(ts_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM ev),
recomputed AS (
  SELECT ws AS window_start, ws + 60 AS window_end, type, count(*) AS cnt,
         CASE WHEN count(*) FILTER (WHERE wm >= ws + 60) > 0 THEN 'late' ELSE 'on_time' END AS firing
  FROM marked WHERE wm IS NULL OR wm < ws + 90 GROUP BY 1, 2, 3 HAVING count(*) > 100),
published AS (SELECT DISTINCT ON (window_start, type) * FROM published_bursts ORDER BY window_start, type, written_at DESC)
SELECT coalesce(p.window_start, r.window_start) AS window_start, coalesce(p.type, r.type) AS type,
       p.cnt AS published_cnt, r.cnt AS computed_cnt,
       CASE WHEN p.cnt IS NULL THEN 'new' WHEN r.cnt IS NULL THEN 'missing'
            WHEN p.cnt = r.cnt THEN 'same' ELSE 'changed' END AS status
FROM published p FULL OUTER JOIN recomputed r ON p.window_start = r.window_start AND p.type = r.type
