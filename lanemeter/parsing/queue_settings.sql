-- The lines with which queue workers announce a lane's concurrency.
SELECT run_id, log_file, line_no, lower(m.lane) AS lane, m.concurrency AS concurrency
FROM (
    SELECT *, regexp_extract(
        line_text,
        '[Ss](?i:tarting[\t-\r\x{85}\pZ]+(High|Low)Con)[Ss](?i:umer)[Ss]'
        || '(?is:.*?Concurrency range:)[\t-\r\x{85}\pZ]*([\d-]+)',
        ['lane', 'concurrency']) AS m
    FROM queue_log
)
WHERE m.lane IN ('High', 'Low')
