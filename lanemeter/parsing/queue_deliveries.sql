-- The deliveries in the queue log.
WITH matched AS (
    SELECT *, regexp_extract(
        line_text, '[Ss](?is:ubject:([^|]+)\|.*?Lag:[\t-\r\x{85}\pZ]*(\d+)m)[Ss]',
        ['subject', 'lag']) AS m
    FROM queue_log
)
SELECT run_id, log_file, line_no, line_text,
       regexp_replace(m.subject, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS subject,
       CASE WHEN regexp_matches(m.subject, '(?i)vip') THEN 'high'
            WHEN regexp_matches(m.subject, '[Ss](?i)tandard') THEN 'low'
            ELSE 'other' END AS lane,
       TRY_CAST(m.lag AS BIGINT) AS latency_ms
FROM matched
WHERE latency_ms IS NOT NULL
