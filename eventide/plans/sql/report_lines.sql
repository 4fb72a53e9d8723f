-- Published burst rows as report text.
SELECT '(TimeWindow{start=' || CAST(window_start * 1000 AS VARCHAR) || ', end=' || CAST(window_end * 1000 AS VARCHAR)
       || '},Count=' || CAST(cnt AS VARCHAR) || ', Type=' || type || ')' AS value
FROM published_bursts
