-- Runs of consecutive sliding burst windows (count above 100) per type.
WITH c AS (
  SELECT ts_s - i AS window_start, type, count(*) AS cnt
  FROM interactions, range(60) r(i) WHERE ts_s IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 100),
g AS (SELECT *, window_start - row_number() OVER (PARTITION BY type ORDER BY window_start) AS grp FROM c)
SELECT type, min(window_start) AS episode_start, max(window_start) + 60 AS episode_end,
       count(*) AS n_windows, max(cnt) AS peak_cnt
FROM g GROUP BY type, grp
