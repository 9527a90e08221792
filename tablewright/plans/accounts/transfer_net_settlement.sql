WITH account AS (
    SELECT customer_id AS account_id, balance_cents AS opening_cents FROM shop_customer WHERE balance_cents IS NOT NULL
), allowed AS (
    SELECT from_account, to_account, amount_cents,
           sum(amount_cents) OVER (PARTITION BY from_account) <= opening_cents AS is_covered
    FROM (SELECT DISTINCT * FROM account_transfer) JOIN account ON from_account = account_id
    WHERE amount_cents > 0 AND from_account <> to_account AND to_account IN (SELECT account_id FROM account)
), moves AS (
    SELECT 'all' AS batch, * FROM allowed UNION ALL SELECT 'covered', * FROM allowed WHERE is_covered
), sums AS (
    SELECT *,
           (SELECT coalesce(sum(amount_cents), 0) FROM moves
            WHERE moves.batch = listed.batch AND from_account = account_id)::BIGINT AS debit_cents,
           (SELECT coalesce(sum(amount_cents), 0) FROM moves
            WHERE moves.batch = listed.batch AND to_account = account_id)::BIGINT AS credit_cents
    FROM (SELECT unnest(['all', 'covered']) AS batch, * FROM account) listed
), effects AS (
    SELECT *, opening_cents - debit_cents + credit_cents AS proposed_cents,
           proposed_cents < 0 AND debit_cents > 0 AS overdrawn
    FROM sums
)
SELECT *, if(bool_or(overdrawn) OVER (PARTITION BY batch), opening_cents, proposed_cents) AS closing_cents
FROM effects
