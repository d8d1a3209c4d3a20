-- uses: topic_deliveries
SELECT run_id, topic, recipient, created_ms, count(*) AS copies,
       count(DISTINCT sent_ms) AS send_times, min(sent_ms) AS first_sent_ms,
       max(sent_ms) AS last_sent_ms, count(DISTINCT consumer) AS consumers
FROM topic_deliveries
GROUP BY ALL
HAVING copies > 1
