-- uses: subject_report_job
SELECT * EXCLUDE (row_no) FROM subject_report_job
