-- uses: current_orders, fct_order_lines
WITH summed AS (
    SELECT order_id, count(*)::INTEGER AS lines,
           sum(ifnull(round(unit_price::VARCHAR::DECIMAL(28, 10) * quantity, 2), 0)) AS goods
    FROM fct_order_lines
    GROUP BY order_id
),
priced AS (
    SELECT *, round(goods * 0.1, 2) AS levy, if(goods > 100, 0, 9.99) AS postage,
           ifnull(discount::VARCHAR::DECIMAL(28, 10), 0) AS rebate,
           round(greatest(goods - rebate + levy + postage, 5), 2)::DOUBLE AS priced_total,
           round(total_amount::VARCHAR::DECIMAL(28, 10), 2)::DOUBLE AS stated_total
    FROM summed JOIN current_orders USING (order_id)
)
SELECT order_id, lines AS item_count, goods::DOUBLE AS subtotal, levy::DOUBLE AS tax,
       postage::DOUBLE AS shipping, priced_total, stated_total,
       is_fraud_suspect IS NOT TRUE AND stated_total IS DISTINCT FROM priced_total AS is_mismatch
FROM priced
