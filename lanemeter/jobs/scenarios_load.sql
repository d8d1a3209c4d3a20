SELECT test_id, scenario_no, lane,
       partition_count || '/' || consumer_count || '/' || thread_count
           || '/' || batch_size || '/' || poll_ms AS settings,
       coalesce(num_mail > 0 AND partition_count > 0 AND consumer_count > 0 AND thread_count > 0
                AND batch_size > 0 AND poll_ms > 0 AND lane IN ('high', 'low'), false) AS usable,
       TRY_CAST(regexp_extract(connect_timeout, seconds, 1) AS INT) AS connect_s,
       TRY_CAST(regexp_extract(request_timeout, seconds, 1) AS INT) AS request_s,
       TRY_CAST(regexp_extract(cpu_load, replace(seconds, '[Ss][Ee][Cc]', '%'), 1) AS INT)
           AS cpu_pct,
       TRY_CAST(regexp_extract(memory_load, replace(seconds, '[Ss][Ee][Cc]', '%'), 1) AS INT)
           AS memory_pct
FROM (
    SELECT *, replace('^\s*(\d{1,9})\s*(?:[Ss][Ee][Cc])?\s*$', '\s', '[\t-\r\x{85}\pZ]') AS seconds
    FROM scenarios
)
