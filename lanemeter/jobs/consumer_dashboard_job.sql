-- uses: consumer_reports_load
SELECT file_id, report_no, 'max_time' AS panel, topic AS series, max(max_s)::DOUBLE AS figure
FROM consumer_reports_load
GROUP BY ALL
UNION ALL
SELECT file_id, report_no, 'avg_time', topic, avg(avg_s)
FROM consumer_reports_load
GROUP BY ALL
UNION ALL
SELECT file_id, report_no, 'total_mails', upper(word[:1]) || lower(word[2:]) || ': ' || consumer,
       avg(total_mails)
FROM (SELECT *, split_part(topic, '-', 1) AS word FROM consumer_reports_load)
GROUP BY ALL
