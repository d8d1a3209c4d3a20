-- uses: decoded_queue_mails, decoded_attempts
SELECT mail_id, m.run_id, queue_name,
       CASE WHEN bool_or(outcome = 'delivered') THEN 'late'
            WHEN count(outcome) > 0 THEN 'failing'
            ELSE 'unattempted' END AS status,
       min(finished_ms - enqueued_ms) FILTER (outcome = 'delivered') AS wait_ms
FROM decoded_queue_mails AS m LEFT JOIN decoded_attempts USING (mail_id)
GROUP BY ALL
HAVING wait_ms IS NULL OR wait_ms > 10000
