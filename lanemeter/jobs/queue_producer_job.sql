SELECT request_id, mail_no, topic AS queue_name, 'noreply@relay.example' AS sender,
       'user-' || mail_no || '@student.example' AS recipient, subject,
       'Please process immediately.' AS body, epoch_us(requested_at) // 1000 AS created_ms
FROM (SELECT *, unnest(range(mail_count)) AS mail_no FROM publish_requests)
WHERE transport = 'queue'
