-- uses: decoded_topic_mails
SELECT run_id, topic, partition_no, (place - 1) // if(lane = 'high', 50, 200) AS batch_no,
       count(*) AS mails, count(*) FILTER (reason IS NULL) AS valid_mails,
       min(offset_no) AS first_offset, max(offset_no) + 1 AS commit_offset
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, topic, partition_no ORDER BY offset_no, mail_id) AS place
    FROM decoded_topic_mails
    WHERE lane <> 'other'
)
GROUP BY ALL
