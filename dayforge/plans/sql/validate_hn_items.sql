-- Fetched forum rows a landing drops or repeats, with the reason.
WITH cur AS (SELECT * FROM ingest_manifests QUALIFY row_number() OVER (PARTITION BY manifest_id ORDER BY written_at DESC) = 1),
r AS (SELECT DISTINCT h.seq, h.id, h.manifest_id, h.time, h.type, c.date AS landing_date FROM hn_items h LEFT JOIN cur c ON c.manifest_id = h.manifest_id),
f AS (SELECT manifest_id, id, min(seq) AS first_seq FROM hn_items GROUP BY manifest_id, id),
x AS (SELECT r.*, f.first_seq FROM r LEFT JOIN f USING (manifest_id, id))
SELECT seq, id, manifest_id, 'no_time' AS reason FROM x WHERE time IS NULL
UNION ALL SELECT seq, id, manifest_id, 'other_day' FROM x WHERE time IS NOT NULL AND strftime(DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER), '%Y-%m-%d') <> landing_date
UNION ALL SELECT seq, id, manifest_id, 'bad_type' FROM x WHERE type IS NULL OR type NOT IN ('story','ask','comment','job','poll')
UNION ALL SELECT seq, id, manifest_id, 'repeat_id' FROM x WHERE seq > first_seq
