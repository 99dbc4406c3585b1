-- Partition 2024/01/15 of the stored posts.
SELECT post_id, author_username, content_text, created_at, post_type, score, year, month, day FROM silver_posts WHERE year = '2024' AND month = '01' AND day = '15'
