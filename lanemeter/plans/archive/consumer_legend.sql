SELECT test_id, consumer_label, if(contains(consumer_label, 'High'), 'red', 'blue') AS colour,
       count(DISTINCT report_no) AS reports
FROM (
    SELECT *, split_part(topic, '-', 1) AS word,
           upper(word[:1]) || lower(word[2:]) || ': ' || consumer AS consumer_label
    FROM consumer_reports
)
GROUP BY ALL
