-- Each topic mail once, with what its payload says, or the reason why it cannot be sent.
WITH mails AS (
    -- DuckDB's parser also takes NaN, Infinity and trailing commas, which strict JSON does not.
    SELECT DISTINCT *,
           CASE WHEN json_valid(payload) AND NOT regexp_matches(
                    regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[]}]')
                THEN payload END AS document
    FROM topic_mails
), repeated_names AS (
    SELECT mail_id
    FROM mails, json_tree(document) AS node
    GROUP BY mail_id, node.parent, node.key
    HAVING count(*) > 1
), timed AS (
    SELECT *, json_type(document, '$.createdAt') AS time_type,
           json_extract_string(document, '$.createdAt') AS time_text,
           CASE WHEN time_type = 'DOUBLE' THEN TRY_CAST(trunc(time_text::DOUBLE) AS HUGEINT)
                WHEN regexp_full_match(time_text, '-?\d+') THEN TRY_CAST(time_text AS HUGEINT)
           END AS stated_ms
    FROM mails
)
SELECT mail_id, run_id, topic, partition_no, offset_no, payload,
       CASE WHEN topic ILIKE 'high%' THEN 'high'
            WHEN topic ILIKE 'low%' THEN 'low'
            ELSE 'other' END AS lane,
       CASE WHEN payload IS NULL THEN 'no_payload'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT'
                 OR mail_id IN (FROM repeated_names) THEN 'bad_json'
            WHEN time_type IS NOT NULL
                 AND NOT coalesce(abs(stated_ms) < 1000000000000000000, false) THEN 'bad_created_at'
            WHEN json_type(document, '$.to') IS DISTINCT FROM 'VARCHAR' THEN 'bad_to'
            WHEN json_type(document, '$.subject') IS DISTINCT FROM 'VARCHAR' THEN 'bad_subject'
            WHEN json_type(document, '$.body') IS DISTINCT FROM 'VARCHAR' THEN 'bad_body'
       END AS reason,
       json_extract_string(document, '$.to') AS recipient,
       json_extract_string(document, '$.subject') AS subject,
       json_extract_string(document, '$.body') AS body,
       coalesce(TRY_CAST(stated_ms AS BIGINT), epoch_us(published_at) // 1000) AS created_ms,
       time_type IS NULL AS time_defaulted
FROM timed
