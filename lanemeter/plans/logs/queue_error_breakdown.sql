-- uses: queue_deliveries
WITH causes AS (
    SELECT run_id,
           regexp_extract(l.line_text, 'Mail Provider failed\. Status: (\w+)', 1) AS status,
           CASE WHEN status <> '' THEN 'status_' || status
                WHEN contains(l.line_text, 'Could not send email to ') THEN 'retry'
                WHEN latency_ms IS NOT NULL THEN 'delivered'
                WHEN NOT regexp_matches(l.line_text, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d [A-Z]+ ')
                    THEN 'stack_trace'
                ELSE 'other' END AS cause
    FROM queue_log l LEFT JOIN queue_deliveries USING (run_id, log_file, line_no)
    WHERE l.line_text ILIKE '%error%'
)
SELECT run_id, cause, count(*) AS error_lines,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
FROM causes
GROUP BY run_id, cause
