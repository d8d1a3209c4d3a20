-- Every line of every report file. `good` is null for headers and empty lines; `f` holds a row's
-- unquoted fields. A shape has one letter per column: count, text or seconds.
WITH split AS (
    SELECT *, regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM report_files
), layouts(header, kind, shape) AS (
    VALUES
        ('report_id,topic,consumer,total_mails,average_execution_time_(s),max_execution_time_(s),'
         || 'grand_total_mails', 'consumer', 'C,T,T,C,S,S,C'),
        ('report_id,topic,consumer,total_mails,average_execution_time_(s),max_execution_time_(s),'
         || 'grand_total_mails,total_errors', 'consumer', 'C,T,T,C,S,S,C,C'),
        ('report_id,subject,concurrency,avg_time(sc),max_time(sc),total_mails,total_errors',
         'subject', 'C,T,T,S,S,C,C'),
        ('report_id,priority,avr_execution_time,max_execution_time', 'priority', 'C,T,S,S')
), numbered AS (
    SELECT file_id, test_id, uploaded_at, coalesce(kind, 'unknown') AS kind, shape,
           unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM split LEFT JOIN layouts ON header = lines[1]
), fields AS (
    SELECT *, string_split(shape, ',') AS types,
           [CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END
            FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM numbered
)
SELECT file_id, line_no, test_id, uploaded_at, kind, len(types) AS width, f,
       CASE WHEN line_no > 1 AND line <> '' THEN coalesce(
           regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)+')
           AND len(f) = len(types)
           AND list_bool_and([
               CASE types[i] WHEN 'C' THEN regexp_full_match(f[i], '\d{1,18}')
                             WHEN 'S' THEN regexp_full_match(f[i], '-?\d{1,10}(\.\d\d?)?')
                             ELSE true END
               FOR i IN range(1, len(types) + 1)]),
           false) END AS good
FROM fields
