-- uses: queue_deliveries
SELECT run_id, log_file, line_no,
       regexp_replace(regexp_extract_all(line_text, '(?i)From:([^|]*)\|', 1)[1],
                      '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS sender,
       regexp_replace(regexp_extract_all(line_text, '(?i)To:([^|]*)\|', 1)[1],
                      '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS recipient,
       subject, lane, latency_ms AS lag_ms, line_text ILIKE '%error%' AS is_error
FROM queue_deliveries
