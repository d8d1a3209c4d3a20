-- uses: topic_deliveries
WITH errors AS (
    SELECT run_id, regexp_extract(line_text, '(?s)Failed: .*?\| Status: (\d+)', 1) AS status,
           CASE WHEN status <> '' THEN 'status_' || status
                WHEN contains(line_text, 'Error sending to ') THEN 'network'
                WHEN contains(line_text, 'Skipping bad JSON') THEN 'bad_json'
                WHEN contains(line_text, 'Consumer Error') THEN 'crash'
                WHEN latency_ms IS NOT NULL THEN 'delivered'
                ELSE 'other' END AS cause
    FROM consumer_log LEFT JOIN topic_deliveries USING (run_id, log_file, line_no)
    WHERE contains(line_text, 'ERROR')
)
SELECT run_id, cause, count(*) AS error_lines,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
FROM errors
GROUP BY run_id, cause
