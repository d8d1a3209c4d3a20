-- uses: decoded_attempts, decoded_queue_mails
SELECT mail_id, attempt_no, kind,
       strftime(epoch_ms(finished_ms), '%Y-%m-%d %H:%M:%S ')
       || if(kind = 'sent', 'INFO  - ', 'ERROR - ')
       || regexp_replace(
           CASE kind
               WHEN 'sent' THEN printf(
                   '| From: %s | To: %s | Subject: %s | HTTP: 200 OK | Lag: %dms', sender,
                   coalesce(recipient, 'null'), coalesce(subject, 'null'), finished_ms - created_ms)
               WHEN 'retry' THEN printf(
                   '[Error %s] Could not send email to %s. Will retry.',
                   if(queue_name ILIKE 'high%', 'VIP', 'STD'), coalesce(recipient, 'null'))
               ELSE printf(
                   'Error, Mail Provider failed. Status: %s | Body: %s',
                   coalesce(http_status::TEXT, 'null'), coalesce(response_body, 'null'))
           END, '[\r\n]', ' ', 'g') AS line_text
FROM decoded_attempts
JOIN decoded_queue_mails USING (mail_id)
JOIN (
    VALUES ('delivered', 'sent'), ('failed', 'refused'), ('failed', 'retry'),
           ('network_error', 'retry')
) AS kinds(outcome, kind) USING (outcome)
