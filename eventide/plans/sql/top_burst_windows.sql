-- Ten busiest (clock minute, type) pairs.
WITH c AS (
  SELECT ts_s - ((ts_s % 60) + 60) % 60 AS window_start, type, count(*) AS cnt
  FROM interactions WHERE ts_s IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (ORDER BY cnt DESC, window_start ASC, type ASC NULLS LAST) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, window_start, window_start + 60 AS window_end, type, cnt FROM r WHERE rank <= 10
