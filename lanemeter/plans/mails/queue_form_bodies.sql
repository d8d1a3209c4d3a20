SELECT DISTINCT mail_id,
       replace(replace(replace(
           concat('from=', url_encode(coalesce(nullif(sender, ''), 'sender@example.com')),
                  '&to=', url_encode(recipient), '&subject=', url_encode(subject),
                  '&text=Body+content+here...'),
           '%20', '+'), '~', '%7E'), '%2A', '*') AS form_body,
       coalesce(sender, '') = '' AS sender_defaulted
FROM queue_mails
