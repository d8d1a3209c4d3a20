-- uses: decoded_topic_mails, consumer_log_write
WITH lines AS (
    SELECT mail_id, regexp_extract(
               line_text,
               replace(
                   'Topic:[^|]+\|\s*Consumer:[^|]+\|\s*Sent to:[^|]+\|'
                   || '\s*Created:\s*(\d+)\s*\|\s*Sent:\s*(\d+)',
                   '\s', '[\t-\r\x{85}\pZ]'),
               ['created', 'sent']) AS m,
           TRY_CAST(m['sent'] AS BIGINT) - TRY_CAST(m['created'] AS BIGINT) AS latency_ms
    FROM consumer_log_write
    WHERE line_text[21:24] = 'INFO'
)
SELECT run_id, lane, count(DISTINCT mail_id) AS published, count(reason) AS rejected,
       count(lines.mail_id) AS logged, count(latency_ms) AS reported,
       printf('%.2f', sum(latency_ms)::DOUBLE / count(latency_ms) / 1000)::DOUBLE AS avg_s,
       printf('%.2f', max(latency_ms) / 1000)::DOUBLE AS max_s
FROM decoded_topic_mails LEFT JOIN lines USING (mail_id)
WHERE lane <> 'other'
GROUP BY ALL
