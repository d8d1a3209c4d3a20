SELECT *, lag(workers) OVER steps AS previous_workers,
       lag(mean_s) OVER steps / nullif(mean_s, 0) AS speedup,
       speedup * previous_workers / workers AS efficiency
FROM (
    SELECT subject, total_mails,
           TRY_CAST(regexp_extract(split_part(concurrency, '-', 2), '^\d{1,9}$') AS INT) AS workers,
           count(*) AS points, avg(avg_s) AS mean_s
    FROM subject_reports
    WHERE workers > 0
    GROUP BY ALL
)
WINDOW steps AS (PARTITION BY subject, total_mails ORDER BY workers)
