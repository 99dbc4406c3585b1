-- Ten highest and ten lowest karma forum users, scored together.
WITH c AS (SELECT username, karma_score FROM silver_users WHERE platform = 'HackerNews' AND karma_score IS NOT NULL),
h AS (SELECT username, karma_score, 'highest' AS rank_type, CAST(row_number() OVER (ORDER BY karma_score DESC, username) AS INTEGER) AS rank_position FROM c QUALIFY rank_position <= 10),
l AS (SELECT username, karma_score, 'lowest' AS rank_type, CAST(row_number() OVER (ORDER BY karma_score ASC, username) AS INTEGER) AS rank_position FROM c QUALIFY rank_position <= 10),
b AS (SELECT * FROM h UNION ALL SELECT * FROM l)
SELECT username, karma_score, rank_type, rank_position,
  CASE WHEN (SELECT count(*) FROM b) = 0 THEN 100.0 ELSE CAST(((CAST((SELECT sum((CASE WHEN username IS NULL THEN 0 ELSE 1 END) + (CASE WHEN karma_score IS NULL THEN 0 ELSE 1 END) + (CASE WHEN rank_type IS NULL THEN 0 ELSE 1 END) + (CASE WHEN rank_position IS NULL THEN 0 ELSE 1 END)) FROM b) AS BIGINT) * 10000) // (CAST((SELECT count(*) FROM b) AS BIGINT) * 4)) + CASE WHEN 2 * ((CAST((SELECT sum((CASE WHEN username IS NULL THEN 0 ELSE 1 END) + (CASE WHEN karma_score IS NULL THEN 0 ELSE 1 END) + (CASE WHEN rank_type IS NULL THEN 0 ELSE 1 END) + (CASE WHEN rank_position IS NULL THEN 0 ELSE 1 END)) FROM b) AS BIGINT) * 10000) % (CAST((SELECT count(*) FROM b) AS BIGINT) * 4)) > (CAST((SELECT count(*) FROM b) AS BIGINT) * 4) THEN 1 WHEN 2 * ((CAST((SELECT sum((CASE WHEN username IS NULL THEN 0 ELSE 1 END) + (CASE WHEN karma_score IS NULL THEN 0 ELSE 1 END) + (CASE WHEN rank_type IS NULL THEN 0 ELSE 1 END) + (CASE WHEN rank_position IS NULL THEN 0 ELSE 1 END)) FROM b) AS BIGINT) * 10000) % (CAST((SELECT count(*) FROM b) AS BIGINT) * 4)) < (CAST((SELECT count(*) FROM b) AS BIGINT) * 4) THEN 0 ELSE ((CAST((SELECT sum((CASE WHEN username IS NULL THEN 0 ELSE 1 END) + (CASE WHEN karma_score IS NULL THEN 0 ELSE 1 END) + (CASE WHEN rank_type IS NULL THEN 0 ELSE 1 END) + (CASE WHEN rank_position IS NULL THEN 0 ELSE 1 END)) FROM b) AS BIGINT) * 10000) // (CAST((SELECT count(*) FROM b) AS BIGINT) * 4)) % 2 END AS DOUBLE) / 100 END AS dq_score, '2024-01-15' AS date FROM b
