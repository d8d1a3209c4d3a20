-- uses: decoded_attempts
WITH gaps AS (
    SELECT *, finished_ms - lag(finished_ms) OVER (PARTITION BY run_id ORDER BY finished_ms) AS gap
    FROM decoded_attempts
    WHERE outcome <> 'delivered'
), bursts AS (
    SELECT *, count(*) FILTER (gap >= 1000) OVER (PARTITION BY run_id ORDER BY finished_ms) AS burst
    FROM gaps
)
SELECT run_id, min(finished_ms) AS start_ms, max(finished_ms) AS end_ms, count(*) AS failures,
       count(*) FILTER (outcome = 'failed' AND http_status = 429) AS rate_limited,
       count(*) FILTER (outcome = 'network_error') AS network_errors
FROM bursts
GROUP BY run_id, burst
HAVING failures >= 5
