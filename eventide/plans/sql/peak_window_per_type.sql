-- Busiest 60 s sliding window per type, earliest on ties.
WITH c AS (
  SELECT ts_s - i AS window_start, type, count(*) AS cnt
  FROM interactions, range(60) r(i) WHERE ts_s IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY type ORDER BY cnt DESC, window_start ASC) AS rn FROM c)
SELECT type, window_start, window_start + 60 AS window_end, cnt FROM r WHERE rn = 1
