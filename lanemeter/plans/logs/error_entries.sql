WITH lines AS (
    SELECT *, regexp_extract(line_text, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d ([A-Z]+) ', 1) AS level
    FROM (
        SELECT 'topic' AS transport, * FROM consumer_log
        UNION ALL
        SELECT 'queue', * FROM queue_log
    )
), entries AS (
    SELECT *, max(line_no) FILTER (level <> '')
                  OVER (PARTITION BY transport, run_id, log_file ORDER BY line_no) AS head
    FROM lines
)
SELECT transport, run_id, log_file, head AS line_no,
       min(line_text[:19]) FILTER (level <> '') AS logged_at,
       count(*) AS entry_lines,
       count(*) FILTER (starts_with(line_text, chr(9) || 'at ')) AS frames,
       arg_max(line_text[12:], entries.line_no) FILTER (starts_with(line_text, 'Caused by: '))
           AS root_cause
FROM entries
GROUP BY transport, run_id, log_file, head
HAVING bool_or(level = 'ERROR')
