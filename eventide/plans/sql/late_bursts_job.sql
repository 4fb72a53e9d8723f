-- Minute emission log above 100 with 30 s lateness, from raw log lines.
WITH p AS (
  SELECT line_id, file_name, value, string_split(rtrim(value, ' '), ' ') AS f FROM activity_lines),
q AS (
  SELECT *,
    CASE WHEN len(f) < 4 THEN 'fields'
         WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS INTEGER) IS NULL THEN 'user_a'
         WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS INTEGER) IS NULL THEN 'user_b'
         WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR TRY_CAST(f[3] AS BIGINT) IS NULL THEN 'ts_s'
    END AS reason
  FROM p),
typed AS (
  SELECT line_id, TRY_CAST(f[1] AS INTEGER) AS user_a, TRY_CAST(f[2] AS INTEGER) AS user_b,
         TRY_CAST(f[3] AS BIGINT) AS ts_s, f[4] AS type
  FROM q WHERE reason IS NULL),
ev AS (SELECT line_id AS seq, ts_s, type FROM typed),
marked AS (
  SELECT *, ts_s - ((ts_s % 60) + 60) % 60 AS ws,
         max(ts_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM ev),
classified AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < ws + 60 THEN 'on_time'
                 WHEN wm < ws + 90 THEN 'late' ELSE 'dropped' END AS status
  FROM marked),
accepted AS (
  SELECT *, row_number() OVER (PARTITION BY ws, type, status ORDER BY seq) AS n FROM classified WHERE status <> 'dropped'),
on_counts AS (SELECT ws, type, count(*) AS on_cnt FROM accepted WHERE status = 'on_time' GROUP BY 1, 2),
emissions AS (
  SELECT ws, type, on_cnt AS cnt, 'on_time' AS firing FROM on_counts
  UNION ALL
  SELECT a.ws, a.type, coalesce(o.on_cnt, 0) + a.n, 'late'
  FROM accepted a LEFT JOIN on_counts o ON a.ws = o.ws AND a.type IS NOT DISTINCT FROM o.type
  WHERE a.status = 'late')
SELECT ws AS window_start, ws + 60 AS window_end, type, cnt, firing FROM emissions WHERE cnt > 100
