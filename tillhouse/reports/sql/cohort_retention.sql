WITH placed AS (
    SELECT customer_id, date_trunc('week', created_at)::DATE AS order_week,
           date_trunc('week', min(created_at) OVER (PARTITION BY customer_id))::DATE AS cohort_week
    FROM raw_orders
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL)
SELECT cohort_week, ((order_week - cohort_week) // 7)::INTEGER AS week_number, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(*) AS orders,
       active_customers / cohort_size AS retention
FROM placed JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, order_week, cohort_size
