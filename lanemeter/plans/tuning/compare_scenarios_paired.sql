-- uses: warmup_trend
SELECT test_id, cand.scenario_no, topic, count(*) AS pairs,
       count(*) FILTER (cand.avg_s < base.avg_s) AS faster_pairs,
       avg(cand.avg_s / base.avg_s) AS mean_ratio
FROM warmup_trend AS cand JOIN warmup_trend AS base USING (test_id, topic, repetition)
WHERE base.scenario_no = cand.scenario_no - 1 AND base.avg_s > 0
GROUP BY ALL
