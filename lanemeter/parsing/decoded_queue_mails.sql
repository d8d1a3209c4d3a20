-- Each queue mail once, with its final sender and its times in milliseconds.
SELECT DISTINCT mail_id, run_id, queue_name, recipient, subject,
       coalesce(nullif(sender, ''), 'sender@example.com') AS sender,
       epoch_us(coalesce(created_at, enqueued_at)) // 1000 AS created_ms,
       epoch_us(enqueued_at) // 1000 AS enqueued_ms
FROM queue_mails
