SELECT s.test_id, scenario_no, lane, report_no, consumer_count AS configured,
       count(DISTINCT consumer) FILTER (
           lane = CASE WHEN topic ILIKE 'high%' THEN 'high'
                       WHEN topic ILIKE 'low%' THEN 'low'
                       ELSE 'other' END) AS seen,
       CASE WHEN configured < seen THEN 0 ELSE configured - seen END AS idle
FROM scenarios AS s
JOIN consumer_reports AS r
    ON r.test_id = s.test_id AND report_no BETWEEN first_report AND last_report
GROUP BY s.test_id, scenario_no, lane, report_no, consumer_count
