-- uses: decoded_attempts
WITH moments AS (
    SELECT run_id, at_ms, sum(sum(step)) OVER run AS open,
           lead(at_ms) OVER run - at_ms AS lasts_ms
    FROM (
        SELECT run_id, unnest([started_ms, finished_ms]) AS at_ms, unnest([1, -1]) AS step
        FROM decoded_attempts
        WHERE finished_ms > started_ms
    )
    GROUP BY run_id, at_ms
    WINDOW run AS (PARTITION BY run_id ORDER BY at_ms)
)
SELECT run_id, attempts, coalesce(max(open), 0)::BIGINT AS peak_open,
       first(at_ms ORDER BY open DESC, at_ms) AS peak_at_ms,
       coalesce(sum(lasts_ms) FILTER (open >= 1), 0)::BIGINT AS busy_ms,
       coalesce(sum(lasts_ms) FILTER (open >= 800), 0)::BIGINT AS over_budget_ms
FROM (SELECT run_id, count(*) AS attempts FROM decoded_attempts GROUP BY ALL)
LEFT JOIN moments USING (run_id)
GROUP BY ALL
