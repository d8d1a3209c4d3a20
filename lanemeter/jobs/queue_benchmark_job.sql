-- uses: decoded_attempts, decoded_queue_mails, queue_log_write
WITH lines AS (
    SELECT q.run_id, regexp_extract(
               line_text, '[Ss](?is:ubject:([^|]+)\|.*?Lag:[\t-\r\x{85}\pZ]*(\d+)m)[Ss]',
               ['subject', 'lag']) AS m,
           TRY_CAST(m['lag'] AS BIGINT) AS latency_ms
    FROM queue_log_write
    JOIN decoded_attempts USING (mail_id, attempt_no)
    JOIN decoded_queue_mails AS q USING (mail_id)
    WHERE kind = 'sent' AND needed AND queue_name IN ('high-priority-mails', 'low-priority-mails')
)
SELECT run_id,
       regexp_replace(m.subject, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS subject,
       count(*) AS total_mails,
       printf('%.2f', sum(latency_ms)::DOUBLE / count(latency_ms) / 1000)::DOUBLE AS avg_s,
       printf('%.2f', max(latency_ms) / 1000)::DOUBLE AS max_s
FROM lines
WHERE latency_ms IS NOT NULL
GROUP BY ALL
