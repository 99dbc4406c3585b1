-- Per UTC day: first and last id, and the id of the latest item before its midnight.
WITH items AS (SELECT DISTINCT id, time FROM hn_items WHERE time IS NOT NULL),
d AS (SELECT id, time, strftime(DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER), '%Y-%m-%d') AS day FROM items),
b AS (SELECT day, min(id) AS first_id, max(id) AS last_id FROM d GROUP BY day)
SELECT b.day, b.first_id, b.last_id,
  coalesce((SELECT i.id FROM items i
            WHERE i.time < date_diff('day', DATE '1970-01-01', CAST(b.day AS DATE)) * 86400
            ORDER BY i.time DESC, i.id DESC LIMIT 1), b.first_id) AS start_id
FROM b
