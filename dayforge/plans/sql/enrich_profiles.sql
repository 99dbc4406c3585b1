-- Profiled unseen authors of the day as new forum users.
WITH cur AS (SELECT * FROM ingest_manifests QUALIFY row_number() OVER (PARTITION BY manifest_id ORDER BY written_at DESC) = 1), land AS (SELECT h.* FROM hn_items h WHERE h.manifest_id IN (SELECT manifest_id FROM cur WHERE source = 'hackernews' AND date = '2024-01-15') AND h.time >= 1705276800 AND h.time < 1705363200 AND h.type IN ('story','ask','comment','job','poll')), hnu AS (SELECT username, karma, created FROM hn_profiles QUALIFY row_number() OVER (PARTITION BY username ORDER BY fetched_at DESC) = 1), nu AS (SELECT lower(substr(sha256(CAST(length('HackerNews') AS VARCHAR) || ':' || 'HackerNews' || ':' || username), 1, 8) || '-' || substr(sha256(CAST(length('HackerNews') AS VARCHAR) || ':' || 'HackerNews' || ':' || username), 9, 4) || '-' || substr(sha256(CAST(length('HackerNews') AS VARCHAR) || ':' || 'HackerNews' || ':' || username), 13, 4) || '-' || substr(sha256(CAST(length('HackerNews') AS VARCHAR) || ':' || 'HackerNews' || ':' || username), 17, 4) || '-' || substr(sha256(CAST(length('HackerNews') AS VARCHAR) || ':' || 'HackerNews' || ':' || username), 21, 12)) AS user_id, username, 'HackerNews' AS platform, karma AS karma_score, CAST(NULL AS BOOLEAN) AS is_verified, CASE WHEN created IS NOT NULL THEN strftime(make_timestamp(CAST(created AS BIGINT) * 1000000), '%Y-%m-%dT%H:%M:%SZ') END AS created_at, CAST(NULL AS BIGINT) AS followers_count FROM hnu),
un AS (SELECT DISTINCT "by" AS username FROM land WHERE "by" IS NOT NULL
       AND "by" NOT IN (SELECT username FROM silver_users WHERE platform = 'HackerNews'))
SELECT nu.* FROM nu JOIN un USING (username)
