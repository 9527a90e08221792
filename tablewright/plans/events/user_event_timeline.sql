SELECT event_id, try_cast(doc ->> '$.user_id' AS BIGINT) AS user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS step, event_type, event_time,
       if(json_type(doc, '$.page') = 'VARCHAR', doc ->> '$.page', NULL) AS page,
       if(json_type(doc, '$.product_id') LIKE '%BIGINT', doc ->> '$.product_id', NULL)::BIGINT AS product_id,
       try_cast(json_extract(doc, '$.total')::VARCHAR AS DOUBLE) AS total
FROM (SELECT DISTINCT *, if(json_valid(payload), payload, NULL) AS doc FROM event_store)
WHERE json_type(doc, '$.user_id') LIKE '%BIGINT'
