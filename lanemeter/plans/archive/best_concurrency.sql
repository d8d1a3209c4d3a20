-- uses: two_lane_reports
SELECT *, count(*) OVER loads AS candidates
FROM two_lane_reports
WINDOW loads AS (PARTITION BY test_id, high_mails, low_mails)
QUALIFY row_number() OVER (loads ORDER BY high_avg_s, high_max_s, low_avg_s, report_no) = 1
