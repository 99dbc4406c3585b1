-- First fetched row per item id.
SELECT id, time, type, "by", title, text, score, url, parent, deleted, dead, manifest_id, chunk_index, seq, fetched_at
FROM hn_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
