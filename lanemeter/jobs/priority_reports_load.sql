-- uses: report_file_lines
SELECT file_id, line_no, test_id, f[1]::BIGINT AS report_no, f[2] AS priority,
       f[3]::DECIMAL(12, 2) AS avg_s, f[4]::DECIMAL(12, 2) AS max_s
FROM report_file_lines
WHERE kind = 'priority' AND good
