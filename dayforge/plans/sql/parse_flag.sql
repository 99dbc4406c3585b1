-- Verified flag: trimmed, lower-cased text equal to 'true'.
SELECT seq, CASE WHEN user_verified IS NULL THEN NULL ELSE lower(regexp_replace(user_verified, '^\s+|\s+$', '', 'g')) = 'true' END AS is_verified FROM x_tweets
