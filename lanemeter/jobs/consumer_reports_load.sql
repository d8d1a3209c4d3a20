-- uses: report_file_lines
SELECT file_id, line_no, test_id, f[1]::BIGINT AS report_no, f[2] AS topic, f[3] AS consumer,
       f[4]::BIGINT AS total_mails, f[5]::DECIMAL(12, 2) AS avg_s, f[6]::DECIMAL(12, 2) AS max_s,
       f[7]::BIGINT AS grand_total_mails, f[8]::BIGINT AS total_errors
FROM report_file_lines
WHERE kind = 'consumer' AND good
