-- uses: topic_deliveries
SELECT *, sum(entered - sent) OVER (PARTITION BY run_id, lane ORDER BY epoch_s)::BIGINT AS backlog
FROM (
    SELECT run_id, lane, at_ms // 1000 AS epoch_s,
           count(*) FILTER (enters) AS entered, count(*) FILTER (NOT enters) AS sent
    FROM (
        SELECT run_id, lane, unnest([created_ms, sent_ms]) AS at_ms, unnest([true, false]) AS enters
        FROM topic_deliveries
        WHERE latency_ms >= 0
    )
    GROUP BY ALL
)
