WITH latest AS (SELECT id::VARCHAR AS post_id, score AS latest FROM hn_items WHERE score IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, seq DESC) = 1),
posts AS (SELECT p.*, p.created_at[1:10] AS date, coalesce(l.latest, p.score) AS fresh
          FROM silver_posts p LEFT JOIN latest l USING (post_id) WHERE p.post_type IN ('story', 'job')),
ranked AS (SELECT *, row_number() OVER (PARTITION BY post_type, date ORDER BY fresh DESC, post_id, year, month, day) AS place
           FROM posts WHERE fresh IS NOT NULL AND date BETWEEN '2024-01-01' AND '2024-01-31'
           QUALIFY place <= 10)
SELECT CASE post_type WHEN 'story' THEN 'top_hn_posts_by_score' ELSE 'top_hn_jobs_by_score' END AS table_name,
       date, place::INT AS rank_position, post_id, content_text, score AS old_score, fresh AS score,
       round(100.0 * (3 * count(*) OVER whole + count(content_text) OVER whole) / (4 * count(*) OVER whole), 2) AS dq_score
FROM ranked WINDOW whole AS (PARTITION BY post_type, date)
