SELECT if(json_type(doc, '$.page') = 'VARCHAR', doc ->> '$.page', NULL) AS page, count(*) AS view_count,
       count(DISTINCT if(json_type(doc, '$.user_id') LIKE '%BIGINT', doc ->> '$.user_id', NULL)) AS visitors,
       count(*) FILTER (json_type(doc, '$.referrer') = 'VARCHAR') AS referred
FROM (SELECT DISTINCT *, if(json_valid(payload), payload, NULL) AS doc FROM event_store)
WHERE json_type(doc) = 'OBJECT' AND event_type = 'page_view'
GROUP BY page
