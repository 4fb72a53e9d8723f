-- Event view: timed rows with unit weight and event time in two forms.
SELECT seq, ts_s, type, CAST(1 AS BIGINT) AS weight, make_timestamp(ts_s * 1000000) AS event_time, ts_s * 1000 AS event_ms
FROM interactions WHERE ts_s IS NOT NULL
