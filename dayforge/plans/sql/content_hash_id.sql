-- SHA-256 of author|date|text, nulls as ''.
SELECT seq, sha256(coalesce(user_name, '') || '|' || coalesce(date, '') || '|' || coalesce(text, '')) AS post_id FROM x_tweets
