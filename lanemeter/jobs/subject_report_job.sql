-- uses: queue_deliveries, lane_settings_last
WITH groups AS (
    SELECT run_id, subject, lane, count(*) AS total_mails,
           printf('%.2f', sum(latency_ms)::DOUBLE / count(latency_ms) / 1000)::DOUBLE AS avg_s,
           printf('%.2f', max(latency_ms) / 1000)::DOUBLE AS max_s,
           min((log_file, line_no)) AS first_seen
    FROM queue_deliveries
    GROUP BY ALL
), errors AS (
    SELECT run_id, count(*) FILTER (line_text ILIKE '%error%') AS total_errors
    FROM queue_log
    GROUP BY ALL
)
SELECT run_id, subject, coalesce(concurrency, 'Unknown') AS concurrency, avg_s, max_s, total_mails,
       total_errors, row_number() OVER (PARTITION BY run_id ORDER BY first_seen)::INT AS row_no
FROM groups JOIN errors USING (run_id) LEFT JOIN lane_settings_last USING (run_id, lane)
