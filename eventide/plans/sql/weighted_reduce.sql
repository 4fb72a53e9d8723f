-- First-arriving event time and weight sum per clock minute and type.
SELECT ts_s - ((ts_s % 60) + 60) % 60 AS window_start, ts_s - ((ts_s % 60) + 60) % 60 + 60 AS window_end,
       type, arg_min(ts_s, seq) AS first_ts_s, count(*) AS weight_sum
FROM interactions WHERE ts_s IS NOT NULL GROUP BY 1, 2, 3
