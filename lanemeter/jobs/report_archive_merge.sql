-- uses: consumer_reports_load
WITH winners AS (
    SELECT r.* EXCLUDE (line_no)
    FROM consumer_reports_load AS r JOIN report_files USING (file_id)
    QUALIFY rank() OVER (
        PARTITION BY r.test_id, report_no ORDER BY uploaded_at DESC, file_id DESC) = 1
)
SELECT *, 'kept' AS origin, NULL::BIGINT AS file_id
FROM consumer_reports ANTI JOIN winners USING (test_id, report_no)
UNION ALL BY NAME
SELECT *, 'replaced' AS origin FROM winners SEMI JOIN consumer_reports USING (test_id, report_no)
UNION ALL BY NAME
SELECT *, 'added' AS origin FROM winners ANTI JOIN consumer_reports USING (test_id, report_no)
