SELECT test_id, report_no, sum(total_mails)::BIGINT AS summed_mails,
       list(DISTINCT grand_total_mails) = [summed_mails] AS totals_match,
       count(DISTINCT total_errors) <= 1 AS errors_agree,
       count(*) - count(DISTINCT (topic, consumer)) AS surplus_rows,
       count(*) FILTER (max_s < avg_s) AS swapped_rows,
       totals_match AND errors_agree AND surplus_rows = 0 AND swapped_rows = 0 AS consistent
FROM consumer_reports
GROUP BY test_id, report_no
