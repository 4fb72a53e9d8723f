-- Per raw log file: valid timed lines, lines behind the log-wide watermark, largest lag, lines dropped.
WITH p AS (
  SELECT line_id, file_name, string_split(rtrim(value, ' '), ' ') AS f FROM activity_lines),
ev AS (
  SELECT line_id, file_name, TRY_CAST(f[3] AS BIGINT) AS ts_s
  FROM p
  WHERE len(f) >= 4
    AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL),
marked AS (
  SELECT *, ts_s - ((ts_s % 60) + 60) % 60 AS ws,
         max(ts_s) OVER (ORDER BY line_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM ev)
SELECT file_name, count(*) AS n_events,
       count(*) FILTER (WHERE wm IS NOT NULL AND ts_s < wm) AS n_behind,
       max(wm - ts_s) FILTER (WHERE wm IS NOT NULL AND ts_s < wm) AS max_lag,
       count(*) FILTER (WHERE wm >= ws + 60) AS n_dropped
FROM marked GROUP BY file_name
