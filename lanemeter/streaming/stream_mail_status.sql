-- uses: decoded_attempts
SELECT mail_id, attempt_no AS last_attempt_no, run_id, outcome, http_status, finished_ms,
       min(finished_ms) FILTER (outcome = 'delivered') OVER mail AS first_delivered_ms
FROM decoded_attempts
WINDOW mail AS (PARTITION BY mail_id)
QUALIFY attempt_no = max(attempt_no) OVER mail
