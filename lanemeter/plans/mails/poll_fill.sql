-- uses: batch_latency
WITH polled AS (
    SELECT *, CASE WHEN topic ILIKE 'high%' THEN 'high'
                   WHEN topic ILIKE 'low%' THEN 'low'
                   ELSE 'other' END AS lane
    FROM batch_latency
)
SELECT run_id, lane, batch_size, count(*) AS polls,
       sum((requests >= batch_size)::INT)::BIGINT AS full_polls,
       avg(requests) AS avg_requests, max(requests) AS max_requests,
       avg(requests) / nullif(batch_size, 0) AS fill
FROM polled
LEFT JOIN test_runs USING (run_id)
LEFT JOIN scenarios USING (test_id, scenario_no, lane)
GROUP BY run_id, lane, batch_size
