-- A stable id per (platform, username).
SELECT DISTINCT platform, username, lower(substr(sha256(CAST(length(platform) AS VARCHAR) || ':' || platform || ':' || username), 1, 8) || '-' || substr(sha256(CAST(length(platform) AS VARCHAR) || ':' || platform || ':' || username), 9, 4) || '-' || substr(sha256(CAST(length(platform) AS VARCHAR) || ':' || platform || ':' || username), 13, 4) || '-' || substr(sha256(CAST(length(platform) AS VARCHAR) || ':' || platform || ':' || username), 17, 4) || '-' || substr(sha256(CAST(length(platform) AS VARCHAR) || ':' || platform || ':' || username), 21, 12)) AS user_id FROM silver_users
