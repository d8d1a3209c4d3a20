-- uses: decoded_topic_mails, decoded_attempts, topic_deliveries
WITH valid AS (
    SELECT mail_id, run_id, created_ms,
           regexp_replace(topic, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS topic,
           regexp_replace(recipient, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS recipient
    FROM decoded_topic_mails
    WHERE reason IS NULL
), unproven AS (
    SELECT mail_id
    FROM valid ANTI JOIN topic_deliveries USING (run_id, topic, recipient, created_ms)
    WHERE mail_id NOT IN (SELECT mail_id FROM decoded_attempts WHERE outcome = 'delivered')
), last_attempts AS (
    SELECT mail_id, try_no, outcome, http_status
    FROM decoded_attempts
    QUALIFY try_no = max(try_no) OVER (PARTITION BY mail_id)
)
SELECT DISTINCT mail_id, run_id, topic, mail_key, payload, coalesce(try_no, 0) AS attempts,
       coalesce(outcome, 'unconfirmed') AS reason, http_status AS last_http_status
FROM topic_mails JOIN unproven USING (mail_id) LEFT JOIN last_attempts USING (mail_id)
