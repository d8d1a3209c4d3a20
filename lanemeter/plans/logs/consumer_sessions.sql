-- uses: topic_deliveries, consumer_starts
WITH sessions AS (
    SELECT s.run_id, s.log_file, s.line_no, topic, consumer,
           lead(s.line_no) OVER (
               PARTITION BY s.run_id, s.log_file, topic, consumer ORDER BY s.line_no) AS restart,
           least(restart, stop.line_no) AS end_line_no
    FROM consumer_starts AS s
    ASOF LEFT JOIN (FROM consumer_log WHERE contains(line_text, 'Shutdown complete.')) AS stop
        ON s.run_id = stop.run_id AND s.log_file = stop.log_file AND s.line_no < stop.line_no
)
SELECT s.run_id, s.log_file, s.line_no, s.topic, s.consumer,
       CASE WHEN end_line_no IS NULL THEN 'open'
            WHEN end_line_no = restart THEN 'restarted'
            ELSE 'graceful' END AS ending,
       end_line_no, count(latency_ms) AS mails, max(latency_ms) AS max_latency_ms
FROM sessions AS s
LEFT JOIN topic_deliveries AS d
    ON d.run_id = s.run_id AND d.log_file = s.log_file AND d.topic = s.topic
    AND d.consumer = s.consumer AND d.line_no > s.line_no
    AND d.line_no < coalesce(end_line_no, 9223372036854775807)
GROUP BY ALL
