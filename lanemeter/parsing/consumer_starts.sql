-- The lines with which topic consumers announce their start.
SELECT run_id, log_file, line_no, m.consumer AS consumer,
       regexp_replace(m.topic, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS topic,
       m.batch::INT AS batch, m.wait::INT AS wait_ms
FROM (
    SELECT *, regexp_extract(
        line_text,
        'Started Consumer (\d+) \| Topic:([^|]+)\| Batch: (\d{1,9}) \| Wait: (\d{1,9})ms',
        ['consumer', 'topic', 'batch', 'wait']) AS m
    FROM consumer_log
)
WHERE m.consumer <> ''
