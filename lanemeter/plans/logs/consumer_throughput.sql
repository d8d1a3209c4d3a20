-- uses: topic_deliveries
SELECT run_id, topic, consumer, count(*) AS mails,
       min(sent_ms) AS first_sent_ms, max(sent_ms) AS last_sent_ms,
       mails * 1000 / nullif(last_sent_ms - first_sent_ms, 0) AS mails_per_s,
       min(latency_ms) AS min_latency_ms
FROM topic_deliveries
GROUP BY run_id, topic, consumer
