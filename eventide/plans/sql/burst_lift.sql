WITH counts AS (
  SELECT ts_s - ((ts_s % 60) + 60) % 60 AS s, type, count(*) AS cnt
  FROM interactions WHERE ts_s IS NOT NULL GROUP BY ALL
)
SELECT b.s AS window_start, b.s + 60 AS window_end, b.type, b.cnt,
       coalesce(sum(p.cnt), 0)::BIGINT AS prior_cnt, 60 * b.cnt / sum(p.cnt)::DOUBLE AS lift
FROM counts b LEFT JOIN counts p
  ON p.type IS NOT DISTINCT FROM b.type AND p.s >= b.s - 3600 AND p.s < b.s
WHERE b.cnt > 100
GROUP BY b.s, b.type, b.cnt
