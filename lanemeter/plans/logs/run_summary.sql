-- uses: topic_deliveries, queue_deliveries
SELECT transport, run_id, count(*) AS total_lines, count(DISTINCT log_file) AS log_files,
       count(latency_ms) AS mails, count(*) FILTER (is_error) AS error_lines,
       error_lines / nullif(error_lines + mails, 0) AS error_rate
FROM (
    SELECT 'topic' AS transport, run_id, log_file, latency_ms,
           contains(line_text, 'ERROR') AS is_error
    FROM consumer_log LEFT JOIN topic_deliveries USING (run_id, log_file, line_no)
    UNION ALL
    SELECT 'queue', run_id, log_file, latency_ms, queue_log.line_text ILIKE '%error%'
    FROM queue_log LEFT JOIN queue_deliveries USING (run_id, log_file, line_no)
)
GROUP BY transport, run_id
