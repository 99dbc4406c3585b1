-- Rows and quality score of every stored posts partition.
WITH t AS (SELECT year, month, day, count(*) AS r, sum((CASE WHEN post_id IS NULL THEN 0 ELSE 1 END) + (CASE WHEN author_username IS NULL THEN 0 ELSE 1 END) + (CASE WHEN content_text IS NULL THEN 0 ELSE 1 END) + (CASE WHEN created_at IS NULL THEN 0 ELSE 1 END) + (CASE WHEN post_type IS NULL THEN 0 ELSE 1 END) + (CASE WHEN score IS NULL THEN 0 ELSE 1 END) + (CASE WHEN year IS NULL THEN 0 ELSE 1 END) + (CASE WHEN month IS NULL THEN 0 ELSE 1 END) + (CASE WHEN day IS NULL THEN 0 ELSE 1 END)) AS c FROM silver_posts GROUP BY year, month, day)
SELECT year, month, day, r AS rows, CASE WHEN r = 0 THEN 100.0 ELSE CAST(((CAST(c AS BIGINT) * 10000) // (CAST(r AS BIGINT) * 9)) + CASE WHEN 2 * ((CAST(c AS BIGINT) * 10000) % (CAST(r AS BIGINT) * 9)) > (CAST(r AS BIGINT) * 9) THEN 1 WHEN 2 * ((CAST(c AS BIGINT) * 10000) % (CAST(r AS BIGINT) * 9)) < (CAST(r AS BIGINT) * 9) THEN 0 ELSE ((CAST(c AS BIGINT) * 10000) // (CAST(r AS BIGINT) * 9)) % 2 END AS DOUBLE) / 100 END AS dq_score FROM t
