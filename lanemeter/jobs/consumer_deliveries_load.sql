-- uses: topic_deliveries
SELECT run_id, log_file, line_no, topic, consumer, recipient, created_ms, sent_ms, latency_ms,
       is_error
FROM topic_deliveries
