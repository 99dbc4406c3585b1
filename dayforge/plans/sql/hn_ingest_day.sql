-- The day's landed forum rows: fetched by a current forum manifest of the day, created on it, forum type.
WITH cur AS (SELECT * FROM ingest_manifests QUALIFY row_number() OVER (PARTITION BY manifest_id ORDER BY written_at DESC) = 1), land AS (SELECT h.* FROM hn_items h WHERE h.manifest_id IN (SELECT manifest_id FROM cur WHERE source = 'hackernews' AND date = '2024-01-15') AND h.time >= 1705276800 AND h.time < 1705363200 AND h.type IN ('story','ask','comment','job','poll'))
SELECT id, time, type, "by", title, text, score, chunk_index, seq, '2024' AS year, '01' AS month, '15' AS day FROM land
