-- The subject reports with exactly one distinct VIP row and one distinct STANDARD row.
WITH single AS (
    FROM (SELECT DISTINCT * FROM subject_reports)
    QUALIFY count(*) OVER (PARTITION BY test_id, report_no, subject) = 1
)
SELECT test_id, high.total_mails AS high_mails, low.total_mails AS low_mails, report_no,
       high.concurrency AS high_concurrency, low.concurrency AS low_concurrency,
       high.avg_s AS high_avg_s, high.max_s AS high_max_s, low.avg_s AS low_avg_s
FROM single AS high JOIN single AS low USING (test_id, report_no)
WHERE high.subject = 'VIP' AND low.subject = 'STANDARD'
