-- uses: measured_rows
WITH contenders AS (
    SELECT test_id, scenario_no, high.num_mail + low.num_mail AS mails,
           high.consumer_count::BIGINT * high.batch_size
               + low.consumer_count::BIGINT * low.batch_size AS sockets,
           high.mean_avg_s AS high_avg_s, low.mean_avg_s AS low_avg_s
    FROM measured_rows AS high JOIN measured_rows AS low USING (test_id, scenario_no)
    WHERE high.lane = 'high' AND low.lane = 'low'
)
SELECT *
FROM contenders AS c
WHERE mails IS NOT NULL AND sockets IS NOT NULL AND NOT EXISTS (
    FROM contenders AS o
    WHERE o.mails = c.mails
      AND o.high_avg_s <= c.high_avg_s AND o.low_avg_s <= c.low_avg_s AND o.sockets <= c.sockets
      AND (o.high_avg_s < c.high_avg_s OR o.low_avg_s < c.low_avg_s OR o.sockets < c.sockets)
)
