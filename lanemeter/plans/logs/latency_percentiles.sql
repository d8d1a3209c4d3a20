-- uses: topic_deliveries
SELECT run_id, lane, mails,
       sorted[(50 * mails + 99) // 100] AS p50_ms,
       sorted[(95 * mails + 99) // 100] AS p95_ms,
       sorted[(99 * mails + 99) // 100] AS p99_ms
FROM (
    SELECT run_id, lane, count(*) AS mails, list(latency_ms ORDER BY latency_ms) AS sorted
    FROM topic_deliveries
    GROUP BY ALL
)
