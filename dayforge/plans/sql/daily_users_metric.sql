-- Per platform: all users, accounts created on the day, one score over all users.
WITH days AS (SELECT strftime(CAST(d AS DATE), '%Y-%m-%d') AS day FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31', INTERVAL 1 DAY) g(d)),
p AS (SELECT platform, count(*) AS total_users, sum((CASE WHEN user_id IS NULL THEN 0 ELSE 1 END) + (CASE WHEN username IS NULL THEN 0 ELSE 1 END) + (CASE WHEN platform IS NULL THEN 0 ELSE 1 END) + (CASE WHEN karma_score IS NULL THEN 0 ELSE 1 END) + (CASE WHEN is_verified IS NULL THEN 0 ELSE 1 END) + (CASE WHEN created_at IS NULL THEN 0 ELSE 1 END) + (CASE WHEN followers_count IS NULL THEN 0 ELSE 1 END) + (CASE WHEN substr(created_at, 1, 10) IS NULL THEN 0 ELSE 1 END)) AS cells FROM silver_users GROUP BY platform),
a AS (SELECT sum(total_users) AS r, sum(cells) AS c FROM p)
SELECT p.total_users, (SELECT count(*) FROM silver_users u WHERE u.platform = p.platform AND starts_with(u.created_at, days.day)) AS new_users,
  CASE WHEN a.r = 0 THEN 100.0 ELSE CAST(((CAST(a.c AS BIGINT) * 10000) // (CAST(a.r AS BIGINT) * 8)) + CASE WHEN 2 * ((CAST(a.c AS BIGINT) * 10000) % (CAST(a.r AS BIGINT) * 8)) > (CAST(a.r AS BIGINT) * 8) THEN 1 WHEN 2 * ((CAST(a.c AS BIGINT) * 10000) % (CAST(a.r AS BIGINT) * 8)) < (CAST(a.r AS BIGINT) * 8) THEN 0 ELSE ((CAST(a.c AS BIGINT) * 10000) // (CAST(a.r AS BIGINT) * 8)) % 2 END AS DOUBLE) / 100 END AS dq_score, p.platform, days.day AS date
FROM p, a, days WHERE days.day = '2024-01-15'
