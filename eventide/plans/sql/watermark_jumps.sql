-- Events that push the zero-delay watermark ahead by more than 30 seconds, with the events behind it while it stood.
WITH ev AS (SELECT * FROM interactions WHERE ts_s IS NOT NULL),
marked AS (
  SELECT *, max(ts_s) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM ev),
behind AS (
  SELECT wm, count(*) AS n_behind, max(wm - ts_s) AS max_lag FROM marked WHERE ts_s < wm GROUP BY wm)
SELECT m.seq, m.ts_s, m.type, m.wm AS prior_wm, m.ts_s - m.wm AS jump_s,
       coalesce(b.n_behind, 0) AS n_behind, b.max_lag
FROM marked m LEFT JOIN behind b ON b.wm = m.ts_s
WHERE m.wm IS NOT NULL AND m.ts_s - m.wm > 30
