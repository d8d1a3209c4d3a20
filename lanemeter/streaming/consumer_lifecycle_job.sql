-- The start line of every priority consumer of a run and its two shutdown lines, with their mails.
-- uses: topic_consumer_job
WITH sends AS (
    FROM topic_consumer_job
    WHERE mail_id IN (SELECT mail_id FROM topic_mails
                      WHERE topic IN ('high-priority-mails', 'low-priority-mails'))
), consumers AS (
    SELECT run_id, lane, consumer_no, (outcome = 'delivered')::INT AS delivered
    FROM sends WHERE consumer_no IS NOT NULL
    UNION ALL SELECT DISTINCT run_id, 'high', unnest(range(6)), 0 FROM sends
    UNION ALL SELECT DISTINCT run_id, 'low', 0, 0 FROM sends
), messages AS (
    SELECT run_id, delivered, unnest([
        format('Started Consumer {} | Topic: {}-priority-mails | {}', consumer_no, lane,
               if(lane = 'high', 'Batch: 50 | Wait: 5ms', 'Batch: 200 | Wait: 10000ms')),
        'Shutting down...', 'Shutdown complete.']) AS message
    FROM consumers
)
SELECT run_id, message, sum(delivered)::BIGINT AS delivered FROM messages GROUP BY ALL
