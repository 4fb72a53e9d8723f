-- Published table after merging recomputed bursts (written_at of merged rows left out).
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
SELECT window_start, window_end, type, cnt, firing FROM published p
WHERE NOT EXISTS (SELECT 1 FROM recomputed r WHERE r.window_start = p.window_start AND r.type IS NOT DISTINCT FROM p.type)
UNION ALL
SELECT window_start, window_end, type, cnt, firing FROM recomputed
