-- UTC creation day and its zero-padded parts.
WITH d AS (SELECT seq, strftime(DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER), '%Y-%m-%d') AS date FROM hn_items WHERE time IS NOT NULL)
SELECT seq, date, substr(date, 1, 4) AS year, substr(date, 6, 2) AS month, substr(date, 9, 2) AS day FROM d
