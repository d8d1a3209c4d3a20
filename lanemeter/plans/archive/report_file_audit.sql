-- uses: report_file_lines
SELECT file_id, kind, kind = 'consumer' AND width = 7 AS old_header,
       count(*) FILTER (good) AS good_rows, count(*) FILTER (NOT good) AS bad_rows,
       count(DISTINCT TRY_CAST(f[1] AS BIGINT)) FILTER (good) AS reports,
       coalesce(max(TRY_CAST(f[1] AS BIGINT)) FILTER (good) + 1, 0) AS next_report_no
FROM report_file_lines
GROUP BY ALL
