-- uses: topic_deliveries
SELECT run_id, count(*) AS high_mails, count(*) FILTER (overtakers > 0) AS overtaken_mails,
       sum(overtakers)::BIGINT AS inversions, max(overtakers) AS worst_overtakes
FROM (
    SELECT high.run_id, count(low.run_id) AS overtakers
    FROM (FROM topic_deliveries WHERE lane = 'high') AS high
    LEFT JOIN (FROM topic_deliveries WHERE lane = 'low') AS low
        ON low.run_id = high.run_id AND low.created_ms > high.created_ms
        AND low.sent_ms < high.sent_ms
    GROUP BY high.run_id, high.log_file, high.line_no
)
GROUP BY run_id
