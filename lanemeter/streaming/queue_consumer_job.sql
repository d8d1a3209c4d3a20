-- uses: decoded_queue_mails, decoded_attempts
SELECT mail_id, m.run_id, queue_name, sender, recipient, subject,
       CASE WHEN bool_or(outcome = 'delivered') THEN 'delivered'
            WHEN count(outcome) > 0 THEN 'retrying'
            ELSE 'waiting' END AS status,
       count(outcome) AS attempts_used,
       min(finished_ms - created_ms) FILTER (outcome = 'delivered') AS lag_ms
FROM decoded_queue_mails AS m LEFT JOIN (FROM decoded_attempts WHERE needed) USING (mail_id)
WHERE queue_name IN ('high-priority-mails', 'low-priority-mails')
GROUP BY ALL
