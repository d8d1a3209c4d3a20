-- uses: two_lane_reports
SELECT *, CASE WHEN min(high_avg_s) OVER peers > 0
               THEN high_avg_s / min(high_avg_s) OVER peers END AS slowdown
FROM (
    SELECT high_concurrency, high_mails, low_concurrency, count(*) AS reports,
           avg(high_avg_s) AS high_avg_s, avg(low_avg_s) AS low_avg_s
    FROM two_lane_reports
    GROUP BY ALL
)
WINDOW peers AS (PARTITION BY high_concurrency, high_mails)
