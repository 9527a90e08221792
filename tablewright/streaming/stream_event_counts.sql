SELECT event_time::DATE AS event_date, event_type, count(*) AS event_count,
       coalesce(sum(try_cast(json_extract(doc, '$.total')::VARCHAR AS DECIMAL(30, 9))), 0)::DOUBLE AS total_sum,
       max(event_time) AS last_event_time
FROM (SELECT DISTINCT *, if(json_valid(payload), payload, NULL) AS doc FROM event_store)
GROUP BY ALL
