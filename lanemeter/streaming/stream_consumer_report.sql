-- uses: topic_deliveries
WITH first_sends AS (
    FROM topic_deliveries
    QUALIFY row_number() OVER (
        PARTITION BY run_id, topic, recipient, created_ms ORDER BY sent_ms, consumer) = 1
), errors AS (
    SELECT run_id, count(*) FILTER (contains(line_text, 'ERROR')) AS total_errors
    FROM consumer_log
    GROUP BY ALL
)
SELECT run_id, topic, consumer, count(*) AS total_mails,
       printf('%.2f', sum(latency_ms)::DOUBLE / count(latency_ms) / 1000)::DOUBLE AS avg_s,
       printf('%.2f', max(latency_ms) / 1000)::DOUBLE AS max_s,
       sum(count(*)) OVER (PARTITION BY run_id)::BIGINT AS grand_total_mails, total_errors
FROM first_sends JOIN errors USING (run_id)
GROUP BY run_id, topic, consumer, total_errors
