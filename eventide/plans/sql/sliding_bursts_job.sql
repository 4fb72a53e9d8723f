-- Sliding 60 s bursts above 100 per type from raw log lines, zero-delay watermark.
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
pairs AS (SELECT marked.*, ts_s - i AS s FROM marked, range(60) r(i))
SELECT s AS window_start, s + 60 AS window_end, type, count(*) AS cnt
FROM pairs WHERE wm IS NULL OR wm < s + 60 GROUP BY 1, 2, 3 HAVING count(*) > 100
