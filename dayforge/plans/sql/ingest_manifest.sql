-- Manifests of every day of the span: forum id range and chunk count; export chunk count and key.
WITH items AS (SELECT id, time FROM hn_items WHERE time IS NOT NULL),
d AS (SELECT id, time, strftime(DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER), '%Y-%m-%d') AS day FROM items),
b AS (SELECT day, min(id) AS first_id FROM d GROUP BY day),
s AS (SELECT b.day, coalesce((SELECT i.id FROM items i WHERE i.time < date_diff('day', DATE '1970-01-01', CAST(b.day AS DATE)) * 86400
        ORDER BY i.time DESC, i.id DESC LIMIT 1), b.first_id) AS start_id,
        (SELECT max(i.id) FROM items i WHERE i.time < date_diff('day', DATE '1970-01-01', CAST(b.day AS DATE)) * 86400 + 86400) AS max_id
      FROM b WHERE b.day BETWEEN '2024-01-01' AND '2024-01-31'),
days AS (SELECT strftime(CAST(d AS DATE), '%Y-%m-%d') AS day FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31', INTERVAL 1 DAY) g(d))
SELECT 'hackernews' AS source, day AS date, CAST((max_id - start_id) // 1000 + 1 AS INTEGER) AS total_chunks,
  start_id, max_id, CAST(NULL AS VARCHAR) AS source_key FROM s
UNION ALL
SELECT 'twitter', day, CAST(ceil((SELECT count(*) FROM x_tweets) / 1000.0) AS INTEGER), NULL, NULL, 'raw/twitter/export.csv' FROM days
