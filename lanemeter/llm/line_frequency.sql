-- Each document's text statistics, the lines that its source repeats too often, and the verdict.
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words, string_split(body, chr(10)) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS phrase
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(5) AS s(step)
    GROUP BY doc_id
), normal_lines AS (
    SELECT doc_id, source, content, line_no,
           regexp_replace(lower(line), '[^\p{L}\p{M}]+', '', 'g') AS letters
    FROM (SELECT doc_id, source, md5(body) AS content, unnest(lines) AS line,
                 unnest(range(len(lines)))::INT AS line_no FROM texts)
    WHERE letters != ''
), counted AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, letters)
              > greatest(10, 0.005 * count(DISTINCT content) OVER (PARTITION BY source)) AS frequent
    FROM normal_lines
), losses AS (
    SELECT doc_id, list(line_no ORDER BY line_no) FILTER (frequent) AS removed,
           sum(if(frequent, 0, length(letters))) < greatest(30, 0.3 * sum(length(letters))) AS too_few
    FROM counted GROUP BY doc_id HAVING bool_or(frequent)
), worded AS (
    SELECT *, [line FOR line IN lines IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS filled FROM texts
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(filled) - len(list_distinct(filled)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND too_few IS NOT TRUE AS kept,
       too_few IS TRUE AS depleted, coalesce(removed, []) AS removed_lines
FROM worded LEFT JOIN repeats USING (doc_id) LEFT JOIN losses USING (doc_id)
