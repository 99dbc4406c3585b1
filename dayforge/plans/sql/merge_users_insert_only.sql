-- Stored forum users unchanged plus profiled names not stored yet.
WITH hnu AS (SELECT username, karma, created FROM hn_profiles QUALIFY row_number() OVER (PARTITION BY username ORDER BY fetched_at DESC) = 1), nu AS (SELECT lower(substr(sha256(CAST(length('HackerNews') AS VARCHAR) || ':' || 'HackerNews' || ':' || username), 1, 8) || '-' || substr(sha256(CAST(length('HackerNews') AS VARCHAR) || ':' || 'HackerNews' || ':' || username), 9, 4) || '-' || substr(sha256(CAST(length('HackerNews') AS VARCHAR) || ':' || 'HackerNews' || ':' || username), 13, 4) || '-' || substr(sha256(CAST(length('HackerNews') AS VARCHAR) || ':' || 'HackerNews' || ':' || username), 17, 4) || '-' || substr(sha256(CAST(length('HackerNews') AS VARCHAR) || ':' || 'HackerNews' || ':' || username), 21, 12)) AS user_id, username, 'HackerNews' AS platform, karma AS karma_score, CAST(NULL AS BOOLEAN) AS is_verified, CASE WHEN created IS NOT NULL THEN strftime(make_timestamp(CAST(created AS BIGINT) * 1000000), '%Y-%m-%dT%H:%M:%SZ') END AS created_at, CAST(NULL AS BIGINT) AS followers_count FROM hnu), st AS (SELECT user_id, username, platform, karma_score, is_verified, created_at, followers_count FROM silver_users WHERE platform = 'HackerNews')
SELECT * FROM st UNION ALL SELECT * FROM nu WHERE username NOT IN (SELECT username FROM st)
