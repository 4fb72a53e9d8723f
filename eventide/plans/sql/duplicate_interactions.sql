-- Interactions stored more than once.
SELECT user_a, user_b, ts_s, type, count(*) AS n_rows, min(seq) AS first_seq, max(seq) AS last_seq
FROM interactions GROUP BY user_a, user_b, ts_s, type HAVING count(*) > 1
