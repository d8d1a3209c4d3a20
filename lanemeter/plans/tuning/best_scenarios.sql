-- uses: measured_rows
SELECT test_id,
       row_number() OVER (
           PARTITION BY test_id
           ORDER BY high.mean_avg_s, high.mean_max_s, low.mean_avg_s, scenario_no)::INT AS place,
       scenario_no, high.mean_avg_s AS high_avg_s, high.mean_max_s AS high_max_s,
       low.mean_avg_s AS low_avg_s, low.mean_max_s AS low_max_s,
       high.settings AS high_settings, low.settings AS low_settings
FROM measured_rows AS high JOIN measured_rows AS low USING (test_id, scenario_no)
WHERE high.lane = 'high' AND low.lane = 'low'
QUALIFY place <= 3
