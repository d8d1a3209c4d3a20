-- uses: queue_settings
WITH last AS (
    SELECT run_id, lane,
           coalesce(last(concurrency ORDER BY log_file, line_no), 'Unknown') AS concurrency,
           count(concurrency) AS setting_lines,
           count(DISTINCT concurrency) > 1 AS changed
    FROM (SELECT DISTINCT run_id, unnest(['high', 'low']) AS lane FROM queue_log)
    LEFT JOIN queue_settings USING (run_id, lane)
    GROUP BY run_id, lane
)
SELECT run_id, lane, concurrency,
       TRY_CAST(regexp_extract(split_part(concurrency, '-', 1), '^\d{1,9}$') AS INT) AS min_conc,
       TRY_CAST(regexp_extract(split_part(concurrency, '-', 2), '^\d{1,9}$') AS INT) AS max_conc,
       setting_lines, changed
FROM last
