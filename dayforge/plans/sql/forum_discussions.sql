WITH RECURSIVE first AS (SELECT * FROM hn_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1),
replies AS (SELECT id, parent, "by", time FROM first WHERE parent IS NOT NULL),
tree AS (SELECT parent AS root_id, id, "by", time, 1 AS depth FROM replies WHERE parent NOT IN (SELECT id FROM replies)
         UNION ALL
         SELECT t.root_id, r.id, r."by", r.time, t.depth + 1 FROM tree t JOIN replies r ON r.parent = t.id)
SELECT t.root_id, f.type, f.title, count(*) AS replies, count(DISTINCT t."by") AS authors, max(t.depth) AS depth,
       strftime(to_timestamp(max(t.time)) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS last_reply_at
FROM tree t LEFT JOIN first f ON f.id = t.root_id
GROUP BY t.root_id, f.type, f.title
