-- Every valid line as a typed interaction, invalid lines skipped.
WITH p AS (
  SELECT line_id, string_split(rtrim(value, ' '), ' ') AS f FROM activity_lines)
SELECT line_id, TRY_CAST(f[1] AS INTEGER) AS user_a, TRY_CAST(f[2] AS INTEGER) AS user_b,
       TRY_CAST(f[3] AS BIGINT) AS ts_s, f[4] AS type
FROM p
WHERE len(f) >= 4
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
