-- uses: decoded_attempts, decoded_queue_mails
SELECT queue_name, try_no::INT AS round_no, count(*) AS tried,
       count(*) FILTER (outcome = 'delivered') AS delivered,
       count(*) FILTER (outcome <> 'delivered' AND goes_on) AS retried,
       count(*) FILTER (outcome <> 'delivered' AND NOT goes_on) AS stranded,
       avg(pause_ms) AS avg_pause_ms
FROM (
    SELECT *, started_ms - lag(finished_ms) OVER mail AS pause_ms,
           lead(try_no) OVER mail IS NOT NULL AS goes_on
    FROM decoded_attempts
    WHERE needed
    WINDOW mail AS (PARTITION BY mail_id ORDER BY try_no)
)
JOIN decoded_queue_mails USING (mail_id)
GROUP BY ALL
