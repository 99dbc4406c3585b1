-- Items of any landing created on the day with a forum post type.
SELECT seq, id, manifest_id, time, type FROM hn_items WHERE time >= 1705276800 AND time < 1705363200 AND type IN ('story','ask','comment','job','poll')
