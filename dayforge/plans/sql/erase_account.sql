-- Content counts and user metrics of every day of the span without the most active forum author.
WITH name AS (SELECT author_username AS u FROM silver_posts WHERE post_type IN ('story','ask','comment','job','poll') AND author_username IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, encode(author_username) LIMIT 1),
days AS (SELECT strftime(CAST(d AS DATE), '%Y-%m-%d') AS day FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31', INTERVAL 1 DAY) g(d)),
p AS (SELECT *, substr(created_at, 1, 10) AS date_only FROM silver_posts
  WHERE post_type IN ('story','ask','comment','job','poll') AND author_username IS DISTINCT FROM (SELECT u FROM name) AND substr(created_at, 1, 10) BETWEEN '2024-01-01' AND '2024-01-31'),
pq AS (SELECT date_only, count(*) * 10 AS cells, count(post_id) + count(author_username) + count(content_text) + count(created_at) + count(post_type) + count(score) + count(year) + count(month) + count(day) + count(date_only) AS filled FROM p GROUP BY 1),
u AS (SELECT * FROM silver_users WHERE NOT (platform = 'HackerNews' AND username IS NOT DISTINCT FROM (SELECT u FROM name))),
uq AS (SELECT count(*) * 8 AS cells, count(user_id) + count(username) + count(platform) + count(karma_score) + count(is_verified) + 2 * count(created_at) + count(followers_count) AS filled FROM u)
SELECT 'daily_content_counts' AS table_name, date_only AS date, post_type AS group_value, count(*) AS count, CAST(NULL AS BIGINT) AS new_users,
  round_even(any_value(CAST(filled AS DOUBLE) * 100 / cells), 2) AS dq_score
FROM p JOIN pq USING (date_only) GROUP BY date_only, post_type
UNION ALL
SELECT 'daily_users_metric', day, platform, count(*), count(*) FILTER (WHERE starts_with(created_at, day)), round_even(any_value(CAST(filled AS DOUBLE) * 100 / cells), 2)
FROM u, days, uq GROUP BY day, platform
