-- uses: measured_rows
WITH usable AS (
    FROM measured_rows WHERE mean_avg_s > 0 AND settings IS NOT NULL
), pairs AS (
    SELECT test_id, lane, [i FOR i IN range(1, 6) IF a.five[i] <> b.five[i]] AS changed,
           a.five[changed[1]] AS from_value, b.five[changed[1]] AS to_value,
           a.mean_avg_s AS from_s, b.mean_avg_s AS to_s
    FROM usable AS a JOIN usable AS b USING (test_id, lane, num_mail, load_mode)
)
SELECT lane,
       ['partition_count', 'consumer_count', 'thread_count', 'batch_size', 'poll_ms'][changed[1]]
           AS setting,
       from_value, to_value, count(*) AS pairs, count(DISTINCT test_id) AS tests,
       count(*) FILTER (to_s < from_s) AS faster_pairs, exp(avg(ln(to_s / from_s))) AS mean_ratio
FROM pairs
WHERE len(changed) = 1 AND from_value < to_value
GROUP BY ALL
