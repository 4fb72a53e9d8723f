-- Sliding emission log with 30 s lateness, emissions above 100.
WITH ev AS (SELECT * FROM interactions WHERE ts_s IS NOT NULL),
marked AS (
  SELECT *, ts_s - ((ts_s % 60) + 60) % 60 AS ws,
         max(ts_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM ev),
pairs AS (SELECT marked.*, ts_s - i AS s FROM marked, range(60) r(i)),
classified AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < s + 60 THEN 'on_time'
                 WHEN wm < s + 90 THEN 'late' ELSE 'dropped' END AS status
  FROM pairs),
accepted AS (
  SELECT *, row_number() OVER (PARTITION BY s, type, status ORDER BY seq) AS n FROM classified WHERE status <> 'dropped'),
on_counts AS (SELECT s, type, count(*) AS on_cnt FROM accepted WHERE status = 'on_time' GROUP BY 1, 2),
emissions AS (
  SELECT s, type, on_cnt AS cnt, 'on_time' AS firing FROM on_counts
  UNION ALL
  SELECT a.s, a.type, coalesce(o.on_cnt, 0) + a.n, 'late'
  FROM accepted a LEFT JOIN on_counts o ON a.s = o.s AND a.type IS NOT DISTINCT FROM o.type
  WHERE a.status = 'late')
SELECT s AS window_start, s + 60 AS window_end, type, cnt, firing FROM emissions WHERE cnt > 100
