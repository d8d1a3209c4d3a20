-- uses: topic_deliveries
SELECT run_id, lane AS priority,
       printf('%.2f', sum(latency_ms)::DOUBLE / count(latency_ms) / 1000)::DOUBLE AS avg_s,
       printf('%.2f', max(latency_ms) / 1000)::DOUBLE AS max_s
FROM topic_deliveries
WHERE lane <> 'other'
GROUP BY ALL
