-- Each attempt once, with its outcome, its place among its mail's attempts, and whether it was
-- needed, that is whether no earlier one had been delivered.
SELECT *,
       row_number() OVER mail AS try_no,
       coalesce(bool_and(outcome <> 'delivered') OVER (
           mail ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS needed
FROM (
    SELECT DISTINCT * EXCLUDE (started_at, finished_at),
           epoch_us(started_at) // 1000 AS started_ms,
           epoch_us(finished_at) // 1000 AS finished_ms,
           CASE WHEN error_text IS NOT NULL THEN 'network_error'
                WHEN http_status = 200 THEN 'delivered'
                ELSE 'failed' END AS outcome
    FROM send_attempts
)
WINDOW mail AS (PARTITION BY mail_id ORDER BY attempt_no)
