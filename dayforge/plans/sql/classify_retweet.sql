-- 'retweet' only for the exact text True.
SELECT seq, CASE WHEN is_retweet = 'True' THEN 'retweet' ELSE 'tweet' END AS post_type FROM x_tweets
