-- uses: report_file_lines
SELECT file_id, line_no, test_id, f[1]::BIGINT AS report_no, f[2] AS subject, f[3] AS concurrency,
       f[4]::DECIMAL(12, 2) AS avg_s, f[5]::DECIMAL(12, 2) AS max_s,
       f[6]::BIGINT AS total_mails, f[7]::BIGINT AS total_errors,
       TRY_CAST(regexp_extract(split_part(concurrency, '-', 1), '^\d{1,9}$') AS INT) AS min_conc,
       TRY_CAST(regexp_extract(split_part(concurrency, '-', 2), '^\d{1,9}$') AS INT) AS max_conc
FROM report_file_lines
WHERE kind = 'subject' AND good
