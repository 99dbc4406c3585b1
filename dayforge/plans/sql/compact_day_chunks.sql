-- Kept rows of every ready forum landing, numbered by (chunk_index, seq) within the landing.
WITH cur AS (SELECT * FROM ingest_manifests QUALIFY row_number() OVER (PARTITION BY manifest_id ORDER BY written_at DESC) = 1),
a AS (SELECT r.manifest_id, count(DISTINCT r.chunk_index) AS n FROM chunk_receipts r JOIN cur c ON r.manifest_id = c.manifest_id
      WHERE r.chunk_index >= 0 AND r.chunk_index < c.total_chunks GROUP BY r.manifest_id),
ready AS (SELECT c.manifest_id, c.date FROM cur c LEFT JOIN a ON a.manifest_id = c.manifest_id
          WHERE c.source = 'hackernews' AND coalesce(a.n, 0) >= c.total_chunks),
land AS (SELECT h.*, r.date FROM hn_items h JOIN ready r ON h.manifest_id = r.manifest_id
         WHERE h.time IS NOT NULL AND h.type IN ('story','ask','comment','job','poll') AND strftime(DATE '1970-01-01' + CAST(floor(h.time / 86400) AS INTEGER), '%Y-%m-%d') = r.date)
SELECT manifest_id, date, row_number() OVER (PARTITION BY manifest_id ORDER BY chunk_index, seq) - 1 AS position,
  id, time, type, "by", title, text, score, chunk_index, seq FROM land
