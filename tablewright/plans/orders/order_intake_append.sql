WITH purchases AS (
    SELECT DISTINCT event_id, event_time, if(json_valid(payload), payload, NULL) AS doc
    FROM event_store
    WHERE event_type = 'purchase'
)
SELECT *, false AS is_new FROM shop_order
UNION ALL
SELECT (SELECT coalesce(max(order_id), 0) FROM shop_order) + row_number() OVER (ORDER BY event_id),
       try_cast(doc ->> '$.user_id' AS BIGINT), event_time, 'pending',
       CASE WHEN json_type(doc, '$.total') IS NULL THEN 0
            WHEN json_type(doc, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN round((doc ->> '$.total')::DECIMAL(30, 12) * 100)::BIGINT END,
       true
FROM purchases
WHERE coalesce(json_type(doc, '$.order_id'), 'NULL') = 'NULL' AND json_type(doc, '$.user_id') IN ('BIGINT', 'UBIGINT')
