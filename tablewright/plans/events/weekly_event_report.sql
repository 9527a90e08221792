WITH dated AS (
    SELECT DISTINCT event_id, event_type, date_trunc('week', event_time)::DATE AS week_start FROM event_store
), calendar AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start FROM dated
)
SELECT week_start, week_start + 6 AS week_end, row_number() OVER (ORDER BY week_start) AS week_num,
       count(event_id) AS event_count, count(*) FILTER (event_type = 'page_view') AS page_views,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM calendar LEFT JOIN dated USING (week_start)
GROUP BY week_start
