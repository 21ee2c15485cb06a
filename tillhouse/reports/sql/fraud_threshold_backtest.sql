WITH tallies AS (
    SELECT threshold::INTEGER AS threshold_usd,
           (SELECT count(*) FROM raw_orders WHERE total_amount >= threshold) AS alerts,
           (SELECT count(*) FROM raw_orders WHERE total_amount >= threshold AND is_fraud_suspect)
               AS caught_suspects,
           (SELECT count(*) FROM raw_orders WHERE is_fraud_suspect) AS suspects
    FROM generate_series(250, 5000, 250) AS candidates(threshold)
)
SELECT *, caught_suspects / nullif(alerts, 0) AS "precision",
       caught_suspects / nullif(suspects, 0) AS recall
FROM tallies
