-- uses: decoded_topic_mails, decoded_queue_mails, decoded_attempts
WITH mails AS (
    SELECT 'topic' AS transport, mail_id, run_id, lane, created_ms
    FROM decoded_topic_mails
    WHERE reason IS NULL
    UNION ALL
    SELECT 'queue', mail_id, run_id,
           CASE WHEN queue_name ILIKE 'high%' THEN 'high'
                WHEN queue_name ILIKE 'low%' THEN 'low'
                ELSE 'other' END,
           created_ms
    FROM decoded_queue_mails
)
SELECT transport, m.run_id, lane, count(*) AS mails,
       avg(opening.started_ms - created_ms) AS waiting_ms,
       avg(success.started_ms - opening.started_ms) AS retrying_ms,
       avg(success.finished_ms - success.started_ms) AS sending_ms,
       avg(success.finished_ms - created_ms) AS total_ms
FROM mails m
JOIN decoded_attempts opening ON opening.mail_id = m.mail_id AND opening.try_no = 1
JOIN decoded_attempts success
  ON success.mail_id = m.mail_id AND success.needed AND success.outcome = 'delivered'
GROUP BY ALL
