SELECT *, mails / sum(mails) OVER topics AS share, mails / avg(mails) OVER topics AS skew
FROM (
    SELECT run_id, topic, partition_no, count(*) AS mails,
           count(DISTINCT mail_key) AS distinct_keys,
           coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
    FROM (SELECT DISTINCT * FROM topic_mails)
    GROUP BY ALL
)
WINDOW topics AS (PARTITION BY run_id, topic)
