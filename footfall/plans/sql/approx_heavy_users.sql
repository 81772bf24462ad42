SELECT uid, count(*) AS events, (sum(count(*)) OVER ())::BIGINT AS total_events
FROM topic_events
WHERE uid IS NOT NULL
GROUP BY uid
QUALIFY events * 200 >= total_events
