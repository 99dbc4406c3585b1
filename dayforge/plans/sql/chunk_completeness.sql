-- Arrived chunks per current manifest and whether the landing is ready.
WITH cur AS (SELECT * FROM ingest_manifests QUALIFY row_number() OVER (PARTITION BY manifest_id ORDER BY written_at DESC) = 1),
a AS (SELECT r.manifest_id, count(DISTINCT r.chunk_index) AS n FROM chunk_receipts r JOIN cur c ON r.manifest_id = c.manifest_id
      WHERE r.chunk_index >= 0 AND r.chunk_index < c.total_chunks GROUP BY r.manifest_id)
SELECT c.manifest_id, c.source, c.date, c.total_chunks, CAST(coalesce(a.n, 0) AS INTEGER) AS arrived,
  coalesce(a.n, 0) >= c.total_chunks AS ready, CAST(coalesce(a.n, 0) AS VARCHAR) || ' of ' || CAST(c.total_chunks AS VARCHAR) AS progress
FROM cur c LEFT JOIN a ON a.manifest_id = c.manifest_id
