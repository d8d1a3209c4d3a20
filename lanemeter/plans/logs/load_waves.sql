-- uses: topic_deliveries
WITH gaps AS (
    SELECT *, created_ms - lag(created_ms) OVER (PARTITION BY run_id ORDER BY created_ms) AS gap
    FROM topic_deliveries
), waves AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 2000)
                  OVER (PARTITION BY run_id ORDER BY created_ms) AS wave_no
    FROM gaps
)
SELECT run_id, wave_no, count(*) AS mails, count(*) FILTER (lane = 'high') AS high_mails,
       min(created_ms) AS first_created_ms, max(created_ms) AS last_created_ms,
       max(sent_ms) - max(created_ms) AS drain_ms, avg(latency_ms) AS avg_ms
FROM waves
GROUP BY ALL
