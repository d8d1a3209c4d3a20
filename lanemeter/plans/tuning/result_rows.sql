-- Each scenario row with each of the archived consumer rows that are its results.
SELECT s.*, r.* EXCLUDE (test_id)
FROM scenarios AS s
JOIN consumer_reports AS r
    ON r.test_id = s.test_id AND report_no BETWEEN first_report AND last_report
    AND lane = CASE WHEN topic ILIKE 'high%' THEN 'high'
                    WHEN topic ILIKE 'low%' THEN 'low'
                    ELSE 'other' END
