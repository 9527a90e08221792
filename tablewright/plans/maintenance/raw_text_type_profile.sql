WITH raw AS (
    SELECT 'birth_date' AS column_name, trim(birth_date, ' ') AS text FROM student
    UNION ALL
    SELECT 'phone', trim(phone, ' ') FROM shop_customer
), typed AS (
    SELECT column_name,
           CASE WHEN text IS NULL THEN 'null'
                WHEN regexp_full_match(text, '[+-]?[0-9]{1,18}') THEN 'integer'
                WHEN regexp_full_match(text, '[+-]?[0-9]{1,18}[.][0-9]+') THEN 'real'
                WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND try_cast(text AS DATE) >= DATE '0001-01-01'
                    THEN 'date'
                ELSE 'text' END AS value_type,
           if(value_type IN ('integer', 'real'), split_part(text, '.', 1), NULL)::BIGINT AS whole
    FROM raw
)
SELECT column_name, value_type, count(*) AS value_count, min(whole) AS min_integer, max(whole) AS max_integer
FROM typed
GROUP BY ALL
