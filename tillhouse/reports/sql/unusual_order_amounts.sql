-- uses: exact_orders
WITH paid AS (
    SELECT order_id, customer_id, created_at, (round(amount, 2) * 100)::HUGEINT AS cents
    FROM exact_orders
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL AND amount >= 0.005
),
compared AS (
    SELECT *, count(*) OVER earlier AS earlier_orders, sum(cents) OVER earlier AS earlier_cents
    FROM paid
    WINDOW earlier AS (
        PARTITION BY customer_id ORDER BY created_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT order_id, customer_id, cents / 100 AS total_amount_usd, earlier_orders,
       ((2 * earlier_cents + earlier_orders) // (2 * earlier_orders)) / 100 AS earlier_mean
FROM compared
WHERE earlier_orders >= 3 AND cents * earlier_orders >= 5 * earlier_cents
