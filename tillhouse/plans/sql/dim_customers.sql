-- uses: stg_customers, exact_orders
SELECT c.customer_id, c.full_name, c.email, c.country, c.tier, c.loyalty_points,
       count(o.order_id) AS lifetime_orders,
       round(ifnull(sum(paid), 0), 2)::DOUBLE AS lifetime_spend_usd,
       ifnull(sign(sum(paid)) * ((floor(abs(sum(paid)) * 200)::HUGEINT + count(paid))
           // (2 * count(paid))) / 100, 0) AS avg_spend_per_order,
       min(o.created_at) AS first_order_date, max(o.created_at) AS last_order_date,
       CASE WHEN count(o.order_id) = 0 THEN 'Prospect'
            WHEN sum(paid) >= 1500 THEN 'VIP Tier'
            WHEN sum(paid) >= 500 THEN 'High Value'
            ELSE 'Active Buyer'
       END AS customer_lifecycle_stage
FROM stg_customers AS c
LEFT JOIN (SELECT *, round(amount, 2) AS paid FROM exact_orders) AS o
    ON o.customer_id = c.customer_id
GROUP BY ALL
