-- uses: consumer_starts
SELECT r.run_id, lane, count(DISTINCT consumer) AS started_consumers,
       started_consumers <> consumer_count AS consumers_differ,
       CASE WHEN batch_size IS NOT NULL THEN count(*) FILTER (batch <> batch_size) > 0 END
           AS batch_differs,
       CASE WHEN poll_ms IS NOT NULL THEN count(*) FILTER (wait_ms <> poll_ms) > 0 END
           AS wait_differs
FROM test_runs AS r
JOIN scenarios USING (test_id, scenario_no)
LEFT JOIN consumer_starts AS s ON s.run_id = r.run_id AND topic = lane || '-priority-mails'
WHERE r.run_id IN (SELECT run_id FROM consumer_starts)
GROUP BY r.run_id, lane, consumer_count, batch_size, poll_ms
