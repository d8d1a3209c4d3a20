-- uses: decoded_attempts, mail_payload_parse
SELECT mail_id, attempt_no, m.run_id,
       strftime(epoch_ms(finished_ms), '%Y-%m-%d %H:%M:%S ')
       || if(outcome = 'delivered', 'INFO ', 'ERROR') || ' mail.relay.Sender - '
       || regexp_replace(
           CASE outcome
               WHEN 'delivered' THEN printf(
                   'Topic: %s | Consumer: %d | Sent to: %s | Created: %d | Sent: %d',
                   topic, a.consumer_no, recipient, created_ms, finished_ms)
               WHEN 'failed' THEN printf(
                   'Failed: %s | Status: %s', recipient, coalesce(http_status::TEXT, 'null'))
               ELSE printf('Error sending to %s: %s', recipient, error_text)
           END, '[\r\n]', ' ', 'g') AS line_text
FROM decoded_attempts AS a JOIN mail_payload_parse AS m USING (mail_id)
