-- uses: decoded_topic_mails
SELECT mail_id, run_id, topic, partition_no, offset_no, reason, payload
FROM decoded_topic_mails
WHERE reason IS NOT NULL
