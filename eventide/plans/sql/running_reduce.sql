SELECT seq, type,
  first_value(ts_s) OVER by_type AS first_ts_s,
  count(*) OVER by_type AS weight_sum
FROM interactions
WHERE ts_s IS NOT NULL
WINDOW by_type AS (PARTITION BY type ORDER BY seq ROWS UNBOUNDED PRECEDING)
