-- uses: decoded_topic_mails
SELECT mail_id, run_id, topic, lane, partition_no AS consumer_no, recipient, subject, body,
       created_ms, time_defaulted
FROM decoded_topic_mails
WHERE reason IS NULL
