-- Stored forum posts created on the day, from every partition.
WITH sel AS (SELECT post_id, author_username, content_text, created_at, post_type, score, year, month, day, substr(created_at, 1, 10) AS date_only FROM silver_posts WHERE post_type IN ('story','ask','comment','job','poll')) SELECT * FROM sel WHERE date_only = '2024-01-15'
