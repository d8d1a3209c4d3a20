-- uses: topic_deliveries
SELECT sent_ms - sent_ms % 60000 AS window_start_ms, lane, count(*) AS mails,
       avg(latency_ms) AS avg_ms, max(latency_ms) AS max_ms
FROM topic_deliveries
GROUP BY ALL
