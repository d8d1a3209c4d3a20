-- The deliveries in the consumer log.
WITH matched AS (
    SELECT *, regexp_extract(
        line_text,
        replace(
            'Topic:([^|]+)\|\s*Consumer:([^|]+)\|\s*Sent to:([^|]+)\|'
            || '\s*Created:\s*(\d+)\s*\|\s*Sent:\s*(\d+)',
            '\s', '[\t-\r\x{85}\pZ]'),
        ['topic', 'consumer', 'recipient', 'created', 'sent']) AS m
    FROM consumer_log
), typed AS (
    SELECT run_id, log_file, line_no,
           regexp_replace(m.topic, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS topic,
           regexp_replace(m.consumer, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS consumer,
           regexp_replace(m.recipient, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
               AS recipient,
           TRY_CAST(m.created AS BIGINT) AS created_ms,
           TRY_CAST(m.sent AS BIGINT) AS sent_ms,
           contains(line_text, 'ERROR') AS is_error
    FROM matched
)
SELECT *, sent_ms - created_ms AS latency_ms, CASE WHEN topic ILIKE 'high%' THEN 'high'
                                                   WHEN topic ILIKE 'low%' THEN 'low'
                                                   ELSE 'other' END AS lane
FROM typed
WHERE created_ms IS NOT NULL AND sent_ms IS NOT NULL
