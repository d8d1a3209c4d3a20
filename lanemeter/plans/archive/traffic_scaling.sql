WITH levels AS (
    SELECT test_id, subject, concurrency, total_mails, avg(avg_s) AS avg_s, avg(max_s) AS max_s
    FROM subject_reports
    WHERE concurrency <> 'Unknown'
    GROUP BY ALL
)
SELECT test_id, subject, concurrency, base.total_mails AS base_mails,
       base.avg_s AS base_avg_s, stress.avg_s AS stress_avg_s,
       stress.avg_s / nullif(base.avg_s, 0) AS avg_ratio,
       stress.max_s / nullif(base.max_s, 0) AS max_ratio
FROM levels AS base JOIN levels AS stress USING (test_id, subject, concurrency)
WHERE base.total_mails > 0 AND stress.total_mails = 10 * base.total_mails::HUGEINT
