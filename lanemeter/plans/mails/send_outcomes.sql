-- uses: decoded_attempts
SELECT run_id, count(*) AS attempts, count(DISTINCT mail_id) AS mails,
       count(*) FILTER (outcome = 'delivered') AS delivered,
       count(*) FILTER (outcome = 'failed') AS failed,
       count(*) FILTER (outcome = 'network_error') AS network_errors,
       count(*) FILTER (outcome = 'failed' AND http_status = 429) AS rate_limited,
       (failed + network_errors) / attempts AS error_rate,
       mails - count(DISTINCT mail_id) FILTER (outcome = 'delivered') AS undelivered_mails
FROM decoded_attempts
GROUP BY run_id
