-- uses: decoded_attempts, mail_payload_parse
SELECT a.run_id, topic, a.consumer_no, batch_no, count(*) AS requests,
       count(*) FILTER (outcome = 'delivered') AS delivered,
       max(finished_ms) - min(started_ms) AS duration_ms,
       min(finished_ms - created_ms) FILTER (outcome = 'delivered') AS min_ms,
       avg(finished_ms - created_ms) FILTER (outcome = 'delivered') AS avg_ms,
       max(finished_ms - created_ms) FILTER (outcome = 'delivered') AS max_ms
FROM decoded_attempts AS a JOIN mail_payload_parse USING (mail_id)
WHERE batch_no IS NOT NULL
GROUP BY ALL
