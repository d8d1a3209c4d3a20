-- uses: result_rows
WITH means AS (
    SELECT test_id, scenario_no, topic,
           sum(avg_s * 100)::DOUBLE / (100 * count(*)) AS avg_s,
           sum(max_s * 100)::DOUBLE / (100 * count(*)) AS max_s
    FROM result_rows
    GROUP BY ALL
)
SELECT test_id, cand.scenario_no, topic, base.avg_s AS base_avg_s, cand.avg_s AS cand_avg_s,
       (cand.avg_s - base.avg_s) / nullif(base.avg_s, 0) * 100 AS avg_change_pct,
       base.max_s AS base_max_s, cand.max_s AS cand_max_s,
       (cand.max_s - base.max_s) / nullif(base.max_s, 0) * 100 AS max_change_pct
FROM means AS cand JOIN means AS base USING (test_id, topic)
WHERE base.scenario_no = cand.scenario_no - 1
