-- The unweighted mean times of reports 0 to 2 and 3 to 5 of each test and topic, and their change.
WITH sides AS (
    SELECT test_id, topic, report_no < 3 AS is_base, count(DISTINCT report_no) AS reports,
           sum(avg_s * 100)::DOUBLE / (count(*) * 100) AS avg_s,
           sum(max_s * 100)::DOUBLE / (count(*) * 100) AS max_s
    FROM consumer_reports WHERE report_no BETWEEN 0 AND 5 GROUP BY ALL
)
SELECT test_id, topic, coalesce(b.reports, 0) AS base_reports, coalesce(c.reports, 0) AS cand_reports,
       b.avg_s AS base_avg_s, c.avg_s AS cand_avg_s,
       (c.avg_s - b.avg_s) / nullif(b.avg_s, 0) * 100 AS avg_change_pct,
       b.max_s AS base_max_s, c.max_s AS cand_max_s,
       (c.max_s - b.max_s) / nullif(b.max_s, 0) * 100 AS max_change_pct
FROM (FROM sides WHERE is_base) AS b FULL JOIN (FROM sides WHERE NOT is_base) AS c USING (test_id, topic)
