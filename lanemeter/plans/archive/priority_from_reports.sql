SELECT test_id, report_no, if(topic ILIKE 'high%', 'high', 'low') AS priority,
       sum(total_mails)::BIGINT AS mails,
       sum(avg_s * total_mails)::DOUBLE / nullif(sum(total_mails), 0) AS avg_s,
       max(max_s) AS max_s
FROM consumer_reports
WHERE topic ILIKE 'high%' OR topic ILIKE 'low%'
GROUP BY ALL
