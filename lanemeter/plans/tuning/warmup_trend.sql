-- uses: result_rows
SELECT test_id, scenario_no, topic, report_no, (row_number() OVER series)::INT AS repetition, avg_s,
       avg_s - lag(avg_s) OVER series AS delta_s,
       delta_s / nullif(lag(avg_s) OVER series, 0) * 100 AS change_pct
FROM (
    SELECT test_id, scenario_no, topic, report_no,
           sum(avg_s * 100)::DOUBLE / (100 * count(*)) AS avg_s
    FROM result_rows
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY test_id, scenario_no, topic ORDER BY report_no)
