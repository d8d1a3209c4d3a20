SELECT test_id, scenario_no, count(*) AS lanes,
       CASE WHEN bool_and(consumer_count IS NOT NULL AND batch_size IS NOT NULL)
            THEN sum(consumer_count::BIGINT * batch_size)::BIGINT END AS sockets,
       800 - sockets AS headroom,
       CASE WHEN sockets < 800 THEN 'ok'
            WHEN sockets < 1000 THEN 'over_budget'
            WHEN sockets < 1024 THEN 'near_limit'
            WHEN sockets >= 1024 THEN 'over_limit'
            ELSE 'unknown' END AS verdict
FROM scenarios
GROUP BY test_id, scenario_no
