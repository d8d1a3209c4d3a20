SELECT transport, run_id,
       CASE WHEN topic ILIKE 'high%' THEN 'high'
            WHEN topic ILIKE 'low%' THEN 'low'
            ELSE 'other' END AS lane,
       count(DISTINCT mail_id) AS mails, min(epoch_us(published_at) // 1000) AS first_ms,
       max(epoch_us(published_at) // 1000) AS last_ms
FROM (
    SELECT 'topic' AS transport, mail_id, run_id, topic, published_at FROM topic_mails
    UNION ALL
    SELECT 'queue', mail_id, run_id, queue_name, enqueued_at FROM queue_mails
)
GROUP BY ALL
