SELECT test_id, scenario_no, lane,
       CASE WHEN p + c + t IS NOT NULL THEN p = c AND c = t END AS one_to_one,
       CASE WHEN c < p THEN 0 ELSE c - p END AS spare_consumers,
       CASE WHEN p < c THEN 0 ELSE p - c END AS extra_partitions,
       CASE WHEN c < t THEN 0 ELSE c - t END AS missing_threads
FROM (
    SELECT *, partition_count::BIGINT AS p, consumer_count::BIGINT AS c, thread_count::BIGINT AS t
    FROM scenarios
)
