-- uses: topic_deliveries
WITH groups AS (
    SELECT run_id, topic, consumer, count(*) AS total_mails,
           printf('%.2f', sum(latency_ms)::DOUBLE / count(latency_ms) / 1000)::DOUBLE AS avg_s,
           printf('%.2f', max(latency_ms) / 1000)::DOUBLE AS max_s,
           min((log_file, line_no)) AS first_seen
    FROM topic_deliveries
    GROUP BY ALL
), errors AS (
    SELECT run_id, count(*) FILTER (contains(line_text, 'ERROR')) AS total_errors
    FROM consumer_log
    GROUP BY ALL
)
SELECT run_id, topic, consumer, total_mails, avg_s, max_s,
       (sum(total_mails) OVER run)::BIGINT AS grand_total_mails, total_errors,
       row_number() OVER (run ORDER BY first_seen)::INT AS row_no
FROM groups JOIN errors USING (run_id)
WINDOW run AS (PARTITION BY run_id)
