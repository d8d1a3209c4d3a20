-- uses: topic_deliveries, queue_deliveries
WITH sized AS (
    SELECT *, (10 ** (length((count(*) OVER (PARTITION BY is_topic, run_id))::TEXT) - 1))::BIGINT
               AS size_class
    FROM (
        SELECT true AS is_topic, run_id, lane, latency_ms FROM topic_deliveries
        UNION ALL
        SELECT false, run_id, lane, latency_ms FROM queue_deliveries
    )
)
SELECT size_class, lane,
       count(*) FILTER (is_topic) AS topic_mails,
       avg(latency_ms) FILTER (is_topic) AS topic_avg_ms,
       max(latency_ms) FILTER (is_topic) AS topic_max_ms,
       count(*) FILTER (NOT is_topic) AS queue_mails,
       avg(latency_ms) FILTER (NOT is_topic) AS queue_avg_ms,
       max(latency_ms) FILTER (NOT is_topic) AS queue_max_ms,
       queue_avg_ms / nullif(topic_avg_ms, 0) AS avg_ratio
FROM sized
WHERE lane <> 'other'
GROUP BY size_class, lane
