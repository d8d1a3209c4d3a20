-- uses: topic_deliveries
SELECT run_id, lane,
       row_number() OVER (
           PARTITION BY run_id, lane ORDER BY latency_ms DESC, log_file, line_no)::INT AS place,
       log_file, line_no, topic, consumer, recipient, latency_ms
FROM topic_deliveries
QUALIFY place <= 10
