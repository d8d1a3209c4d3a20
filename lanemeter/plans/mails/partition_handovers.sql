-- uses: decoded_attempts
WITH marked AS (
    SELECT mails.*, attempt_no, consumer_no, started_ms, finished_ms,
           consumer_no IS DISTINCT FROM lag(consumer_no) OVER (
               PARTITION BY mails.run_id, topic, partition_no
               ORDER BY started_ms, offset_no, mail_id, attempt_no) AS opens
    FROM (SELECT DISTINCT mail_id, run_id, topic, partition_no, offset_no FROM topic_mails) AS mails
    JOIN decoded_attempts USING (mail_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY run_id, topic, partition_no
        ORDER BY started_ms, offset_no, mail_id, attempt_no) AS spell_no
    FROM marked
), spells AS (
    SELECT run_id, topic, partition_no, spell_no, consumer_no, count(*) AS attempts,
           min(started_ms) AS start_ms, max(finished_ms) AS end_ms
    FROM numbered
    GROUP BY ALL
)
SELECT *, start_ms - lag(end_ms) OVER (
    PARTITION BY run_id, topic, partition_no ORDER BY spell_no) AS pause_ms
FROM spells
