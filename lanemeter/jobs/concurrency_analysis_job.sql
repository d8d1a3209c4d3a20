-- uses: subject_reports_load
SELECT concurrency, subject, min_conc AS sort_key,
       dense_rank() OVER (ORDER BY min_conc NULLS LAST, concurrency)::INT AS axis_no,
       count(*) AS points, count(DISTINCT file_id) AS source_files,
       avg(avg_s) AS mean_avg_s, avg(max_s) AS mean_max_s
FROM subject_reports_load
GROUP BY concurrency, subject, min_conc
