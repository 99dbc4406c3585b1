-- Chunks of 1,000 ids over each current forum manifest's inclusive id range.
WITH cur AS (SELECT * FROM ingest_manifests QUALIFY row_number() OVER (PARTITION BY manifest_id ORDER BY written_at DESC) = 1),
m AS (SELECT * FROM cur WHERE source = 'hackernews' AND start_id IS NOT NULL AND max_id IS NOT NULL AND start_id <= max_id),
c AS (SELECT manifest_id, start_id, max_id, CAST(g AS INTEGER) AS chunk_index FROM m, generate_series(0, (max_id - start_id) // 1000) t(g))
SELECT manifest_id, chunk_index, start_id + 1000 * chunk_index AS first_id,
  least(max_id, start_id + 1000 * chunk_index + 999) AS last_id,
  least(max_id, start_id + 1000 * chunk_index + 999) - (start_id + 1000 * chunk_index) + 1 AS n_ids
FROM c
