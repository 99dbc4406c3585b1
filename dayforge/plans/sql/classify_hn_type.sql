-- 'ask' for a story whose trimmed lower-cased title starts with 'ask hn:'.
SELECT seq, id, CASE WHEN type = 'story' AND starts_with(lower(regexp_replace(coalesce(title, ''), '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g')), 'ask hn:') THEN 'ask' ELSE coalesce(type, 'unknown') END AS post_type FROM hn_items
