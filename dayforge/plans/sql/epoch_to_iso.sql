-- Item times and profile creation times as UTC ISO text and day.
SELECT 'item' AS source, CAST(seq AS VARCHAR) AS ref, time AS epoch, strftime(make_timestamp(CAST(time AS BIGINT) * 1000000), '%Y-%m-%dT%H:%M:%SZ') AS iso, strftime(DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER), '%Y-%m-%d') AS utc_date FROM hn_items WHERE time IS NOT NULL
UNION ALL
SELECT 'profile', username, created, strftime(make_timestamp(CAST(created AS BIGINT) * 1000000), '%Y-%m-%dT%H:%M:%SZ'), strftime(DATE '1970-01-01' + CAST(floor(created / 86400) AS INTEGER), '%Y-%m-%d') FROM hn_profiles WHERE created IS NOT NULL
