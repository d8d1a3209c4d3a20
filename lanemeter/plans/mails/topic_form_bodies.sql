-- uses: mail_payload_parse
SELECT mail_id,
       replace(replace(replace(
           'from=sender%40example.com&to=' || url_encode(recipient)
           || '&subject=' || url_encode(subject) || '&text=' || url_encode(body),
           '%20', '+'), '~', '%7E'), '%2A', '*') AS form_body,
       length(form_body) AS content_length
FROM mail_payload_parse
