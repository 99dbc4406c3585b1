-- Ten highest-scored jobs of every day of the span.
WITH sel AS (SELECT post_id, author_username, content_text, created_at, post_type, score, year, month, day, substr(created_at, 1, 10) AS date_only FROM silver_posts WHERE post_type IN ('story','ask','comment','job','poll')),
c AS (SELECT date_only AS date, post_id, content_text, score FROM sel WHERE post_type = 'job' AND score IS NOT NULL AND date_only BETWEEN '2024-01-01' AND '2024-01-31'),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY score DESC, post_id ASC) AS INTEGER) AS rank_position FROM c QUALIFY rank_position <= 10),
s AS (SELECT date, count(*) AS n, sum((CASE WHEN post_id IS NULL THEN 0 ELSE 1 END) + (CASE WHEN content_text IS NULL THEN 0 ELSE 1 END) + (CASE WHEN score IS NULL THEN 0 ELSE 1 END) + (CASE WHEN rank_position IS NULL THEN 0 ELSE 1 END)) AS cells FROM r GROUP BY date)
SELECT post_id, content_text, score, rank_position, CASE WHEN s.n = 0 THEN 100.0 ELSE CAST(((CAST(s.cells AS BIGINT) * 10000) // (CAST(s.n AS BIGINT) * 4)) + CASE WHEN 2 * ((CAST(s.cells AS BIGINT) * 10000) % (CAST(s.n AS BIGINT) * 4)) > (CAST(s.n AS BIGINT) * 4) THEN 1 WHEN 2 * ((CAST(s.cells AS BIGINT) * 10000) % (CAST(s.n AS BIGINT) * 4)) < (CAST(s.n AS BIGINT) * 4) THEN 0 ELSE ((CAST(s.cells AS BIGINT) * 10000) // (CAST(s.n AS BIGINT) * 4)) % 2 END AS DOUBLE) / 100 END AS dq_score, date FROM r JOIN s USING (date)
