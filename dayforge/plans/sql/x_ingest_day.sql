-- The whole export with 1,000-record chunks in seq order and the run day's parts.
SELECT seq, CAST((row_number() OVER (ORDER BY seq) - 1) // 1000 AS INTEGER) AS chunk_index,
  user_name, user_location, user_description, user_created, user_followers, user_friends, user_favourites,
  user_verified, date, text, hashtags, source, is_retweet, '2024' AS year, '01' AS month, '15' AS day
FROM x_tweets
