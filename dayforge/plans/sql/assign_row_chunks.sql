-- Chunks of 1,000 export records in seq order.
WITH p AS (SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS pos FROM x_tweets)
SELECT CAST(pos // 1000 AS INTEGER) AS chunk_index, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n_rows
FROM p GROUP BY pos // 1000
