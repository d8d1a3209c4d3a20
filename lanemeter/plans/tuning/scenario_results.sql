-- uses: measured_rows
SELECT test_id, scenario_no, lane, num_mail,
       partition_count || '/' || consumer_count || '/' || thread_count
           || '/' || batch_size || '/' || poll_ms AS settings,
       coalesce(reports, 0) AS reports, coalesce(mails, 0) AS mails, mean_avg_s, mean_max_s, worst_s
FROM scenarios
LEFT JOIN (
    SELECT test_id, scenario_no, lane, reports, mails, mean_avg_s, mean_max_s, worst_s
    FROM measured_rows
) USING (test_id, scenario_no, lane)
