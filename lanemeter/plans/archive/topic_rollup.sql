SELECT test_id, report_no, topic, max(max_s) AS max_s, avg(avg_s) AS avg_s,
       count(*) AS consumer_rows, count(DISTINCT consumer) AS consumers
FROM consumer_reports
GROUP BY ALL
