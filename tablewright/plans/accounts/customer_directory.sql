SELECT customer_id, row_number() OVER (ORDER BY city NULLS FIRST, created_at DESC NULLS LAST, customer_id) AS place,
       trim(first_name, ' ') || ' ' || trim(last_name, ' ') AS full_name,
       regexp_replace(email, '^[^@]*@', '') AS email_domain,
       coalesce(nullif(replace(trim(phone, ' '), '-', ''), ''), 'No phone') AS phone
FROM shop_customer
