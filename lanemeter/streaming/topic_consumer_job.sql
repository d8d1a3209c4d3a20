-- uses: decoded_topic_mails, decoded_attempts
SELECT m.mail_id, m.run_id, lane,
       if(reason IS NULL, coalesce(a.outcome, 'unanswered'), 'dead_letter') AS outcome,
       consumer_no, http_status,
       CASE WHEN a.outcome = 'delivered' THEN finished_ms - created_ms END AS latency_ms
FROM decoded_topic_mails AS m
LEFT JOIN (FROM decoded_attempts WHERE try_no = 1) AS a
    ON a.mail_id = CASE WHEN reason IS NULL THEN m.mail_id END
