-- uses: decoded_topic_mails, topic_deliveries
WITH sent AS (
    SELECT run_id,
           regexp_replace(topic, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS topic,
           regexp_replace(recipient, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS recipient,
           created_ms, count(*) AS mails
    FROM decoded_topic_mails
    WHERE reason IS NULL
    GROUP BY ALL
), seen AS (
    SELECT run_id, topic, recipient, created_ms, count(*) AS lines
    FROM topic_deliveries
    GROUP BY ALL
), both_sides AS (
    SELECT run_id, topic, coalesce(mails, 0) AS p, coalesce(lines, 0) AS d
    FROM sent FULL JOIN seen USING (run_id, topic, recipient, created_ms)
)
SELECT run_id, topic, sum(p)::BIGINT AS published, sum(d)::BIGINT AS logged,
       sum(least(p, d))::BIGINT AS matched, sum(greatest(p - d, 0))::BIGINT AS missing,
       sum(if(d > p AND p > 0, d - p, 0))::BIGINT AS resent,
       sum(if(p = 0, d, 0))::BIGINT AS unexpected
FROM both_sides
WHERE run_id IN (SELECT run_id FROM topic_mails INTERSECT SELECT run_id FROM consumer_log)
GROUP BY ALL
