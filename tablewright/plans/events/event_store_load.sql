SELECT event_id, event_type, event_time,
       if(json_type(doc, '$.user_id') LIKE '%BIGINT', doc ->> '$.user_id', NULL)::BIGINT AS user_id,
       if(json_type(doc, '$.page') = 'VARCHAR', doc ->> '$.page', NULL) AS page,
       if(json_type(doc, '$.referrer') = 'VARCHAR', doc ->> '$.referrer', NULL) AS referrer,
       if(json_type(doc, '$.product_id') LIKE '%BIGINT', doc ->> '$.product_id', NULL)::BIGINT AS product_id,
       if(json_type(doc, '$.quantity') LIKE '%BIGINT', doc ->> '$.quantity', NULL)::BIGINT AS quantity,
       if(json_type(doc, '$.order_id') LIKE '%BIGINT', doc ->> '$.order_id', NULL)::BIGINT AS order_id,
       try_cast(json_extract(doc, '$.total')::VARCHAR AS DOUBLE) AS total,
       if(json_type(doc, '$.items') = 'ARRAY', json_array_length(doc, '$.items'), NULL)::BIGINT AS item_count
FROM (SELECT DISTINCT *, if(json_valid(payload), payload, NULL) AS doc FROM event_store)
WHERE json_type(doc) = 'OBJECT'
