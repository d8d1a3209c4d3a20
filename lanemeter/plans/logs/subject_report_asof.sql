-- uses: queue_deliveries, queue_settings
SELECT d.run_id, subject, coalesce(concurrency, 'Unknown') AS concurrency, count(*) AS total_mails,
       printf('%.2f', sum(latency_ms)::DOUBLE / count(latency_ms) / 1000)::DOUBLE AS avg_s,
       printf('%.2f', max(latency_ms) / 1000)::DOUBLE AS max_s
FROM queue_deliveries AS d
ASOF LEFT JOIN queue_settings AS s
    ON d.run_id = s.run_id AND d.log_file = s.log_file AND d.lane = s.lane
    AND d.line_no >= s.line_no
GROUP BY ALL
