SELECT request_id, mail_no, topic, 'key-' || mail_no AS mail_key,
       printf('{ "to": "user-%d@%s.example", "subject": "%s Alert #%d", '
              || '"body": "Please process immediately.", "createdAt": %d }',
              mail_no, lower(kind), kind, mail_no, epoch_us(requested_at) // 1000) AS payload
FROM (
    SELECT *, unnest(range(mail_count)) AS mail_no,
           if(contains(topic, 'high'), 'VIP', 'Standard') AS kind
    FROM publish_requests
    WHERE transport = 'topic'
)
