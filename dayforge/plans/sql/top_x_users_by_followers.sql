-- Ten X users with most followers.
WITH t AS (SELECT username, followers_count FROM silver_users WHERE platform = 'X' AND followers_count IS NOT NULL
           ORDER BY followers_count DESC, username ASC LIMIT 10),
r AS (SELECT username, followers_count, CAST(row_number() OVER (ORDER BY followers_count DESC, username ASC) AS INTEGER) AS rank_position FROM t)
SELECT username, followers_count, rank_position,
  CASE WHEN (SELECT count(*) FROM r) = 0 THEN 100.0 ELSE CAST(((CAST((SELECT sum((CASE WHEN username IS NULL THEN 0 ELSE 1 END) + (CASE WHEN followers_count IS NULL THEN 0 ELSE 1 END) + (CASE WHEN rank_position IS NULL THEN 0 ELSE 1 END)) FROM r) AS BIGINT) * 10000) // (CAST((SELECT count(*) FROM r) AS BIGINT) * 3)) + CASE WHEN 2 * ((CAST((SELECT sum((CASE WHEN username IS NULL THEN 0 ELSE 1 END) + (CASE WHEN followers_count IS NULL THEN 0 ELSE 1 END) + (CASE WHEN rank_position IS NULL THEN 0 ELSE 1 END)) FROM r) AS BIGINT) * 10000) % (CAST((SELECT count(*) FROM r) AS BIGINT) * 3)) > (CAST((SELECT count(*) FROM r) AS BIGINT) * 3) THEN 1 WHEN 2 * ((CAST((SELECT sum((CASE WHEN username IS NULL THEN 0 ELSE 1 END) + (CASE WHEN followers_count IS NULL THEN 0 ELSE 1 END) + (CASE WHEN rank_position IS NULL THEN 0 ELSE 1 END)) FROM r) AS BIGINT) * 10000) % (CAST((SELECT count(*) FROM r) AS BIGINT) * 3)) < (CAST((SELECT count(*) FROM r) AS BIGINT) * 3) THEN 0 ELSE ((CAST((SELECT sum((CASE WHEN username IS NULL THEN 0 ELSE 1 END) + (CASE WHEN followers_count IS NULL THEN 0 ELSE 1 END) + (CASE WHEN rank_position IS NULL THEN 0 ELSE 1 END)) FROM r) AS BIGINT) * 10000) // (CAST((SELECT count(*) FROM r) AS BIGINT) * 3)) % 2 END AS DOUBLE) / 100 END AS dq_score, '2024-01-15' AS date FROM r
