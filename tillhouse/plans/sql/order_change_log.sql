WITH versions AS (
    SELECT seq, order_id,
           struct_pack(country, created_at, customer_id, is_fraud_suspect, order_status,
                       total_amount) AS this
    FROM (SELECT * FROM order_events UNION ALL BY NAME SELECT * FROM raw_orders)
    WHERE order_id IS NOT NULL
),
chained AS (
    SELECT *, lag(this) OVER in_order AS prior, row_number() OVER in_order = 1 AS is_first
    FROM versions
    WINDOW in_order AS (PARTITION BY order_id ORDER BY seq NULLS FIRST)
),
compared AS (
    SELECT *, if(is_first, '', concat_ws(',',
        if(this.country IS DISTINCT FROM prior.country, 'country', NULL),
        if(this.created_at IS DISTINCT FROM prior.created_at, 'created_at', NULL),
        if(this.customer_id IS DISTINCT FROM prior.customer_id, 'customer_id', NULL),
        if(this.is_fraud_suspect IS DISTINCT FROM prior.is_fraud_suspect, 'is_fraud_suspect', NULL),
        if(this.order_status IS DISTINCT FROM prior.order_status, 'order_status', NULL),
        if(this.total_amount IS DISTINCT FROM prior.total_amount, 'total_amount', NULL)
    )) AS changed_columns
    FROM chained
)
SELECT seq, order_id,
       if(is_first, 'insert', if(changed_columns = '', 'replay', 'update')) AS action,
       changed_columns, prior.total_amount AS old_amount, this.total_amount AS new_amount
FROM compared
WHERE seq IS NOT NULL
