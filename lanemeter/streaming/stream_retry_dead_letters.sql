-- uses: decoded_queue_mails, decoded_attempts
SELECT mail_id, queue_name, try_no AS attempts_used,
       CASE WHEN outcome = 'delivered' THEN 'recovered'
            WHEN try_no = 3 THEN 'dead_letter'
            ELSE 'awaiting_retry' END AS status,
       outcome AS last_outcome, http_status AS last_http_status
FROM decoded_queue_mails JOIN decoded_attempts USING (mail_id)
WHERE needed AND try_no <= 3 AND NOT (try_no = 1 AND outcome = 'delivered')
QUALIFY try_no = max(try_no) OVER (PARTITION BY mail_id)
