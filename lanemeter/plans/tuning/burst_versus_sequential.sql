-- uses: measured_rows
SELECT test_id, lane, b.scenario_no AS burst_no, s.scenario_no AS sequential_no,
       b.mean_avg_s AS burst_avg_s, s.mean_avg_s AS sequential_avg_s,
       b.mean_avg_s / nullif(s.mean_avg_s, 0) AS avg_ratio,
       b.mean_max_s / nullif(s.mean_max_s, 0) AS max_ratio
FROM measured_rows AS b JOIN measured_rows AS s USING (test_id, lane, num_mail, settings)
WHERE b.load_mode = 'burst' AND s.load_mode = 'sequential'
