-- Expected chunks with no receipt, with the forum id range to refetch.
WITH cur AS (SELECT * FROM ingest_manifests QUALIFY row_number() OVER (PARTITION BY manifest_id ORDER BY written_at DESC) = 1),
e AS (SELECT manifest_id, source, date, start_id, max_id, CAST(g AS INTEGER) AS chunk_index FROM cur, generate_series(0, total_chunks - 1) t(g) WHERE total_chunks > 0)
SELECT manifest_id, source, date, chunk_index,
  CASE WHEN source = 'hackernews' THEN start_id + 1000 * chunk_index END AS first_id,
  CASE WHEN source = 'hackernews' THEN least(max_id, start_id + 1000 * chunk_index + 999) END AS last_id
FROM e WHERE NOT EXISTS (SELECT 1 FROM chunk_receipts r WHERE r.manifest_id = e.manifest_id AND r.chunk_index = e.chunk_index)
