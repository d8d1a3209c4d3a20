-- uses: consumer_report_job
WITH numbered AS (
    SELECT run_id, test_id,
           coalesce(highest, -1)
               + row_number() OVER (PARTITION BY test_id ORDER BY started_at, run_id) AS report_no
    FROM test_runs
    LEFT JOIN (SELECT test_id, max(report_no) AS highest FROM consumer_reports GROUP BY ALL)
        USING (test_id)
    WHERE run_id IN (SELECT run_id FROM consumer_log)
)
SELECT run_id, topic, consumer, test_id, report_no, total_mails, avg_s, max_s, grand_total_mails,
       total_errors
FROM consumer_report_job JOIN numbered USING (run_id)
