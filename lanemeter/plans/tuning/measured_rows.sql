-- The scenario rows that have results. Means divide whole numbers, so equal ones compare equal.
-- uses: result_rows
SELECT test_id, scenario_no, lane, num_mail, load_mode, consumer_count, batch_size,
       [partition_count, consumer_count, thread_count, batch_size, poll_ms] AS five,
       partition_count || '/' || consumer_count || '/' || thread_count
           || '/' || batch_size || '/' || poll_ms AS settings,
       count(DISTINCT report_no) AS reports, sum(total_mails)::BIGINT AS mails,
       count(*) AS points, sum(avg_s * 100)::HUGEINT AS hundredths,
       sum(avg_s * 100)::DOUBLE / (100 * count(*)) AS mean_avg_s,
       sum(max_s * 100)::DOUBLE / (100 * count(*)) AS mean_max_s,
       max(max_s) AS worst_s
FROM result_rows
GROUP BY ALL
