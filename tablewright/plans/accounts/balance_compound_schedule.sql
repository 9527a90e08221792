WITH RECURSIVE schedule AS (
    SELECT customer_id, 0::BIGINT AS year_num, balance_cents, balance_cents AS opening
    FROM shop_customer
    WHERE balance_cents IS NOT NULL
    UNION ALL
    SELECT customer_id, year_num + 1, round(balance_cents * 1.10)::BIGINT, opening FROM schedule WHERE year_num < 20
)
SELECT customer_id, year_num, balance_cents, balance_cents - opening AS interest_cents FROM schedule
