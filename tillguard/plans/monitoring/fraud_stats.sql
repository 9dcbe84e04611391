SELECT
    count(*) AS total_transactions,
    count(*) FILTER (prediction = 1) AS total_fraud,
    coalesce(sum(amount_src), 0) AS total_amount,
    coalesce(sum(amount_src) FILTER (prediction = 1), 0) AS fraud_amount,
    coalesce(avg(amount_src), 0) AS avg_amount,
    coalesce(avg(fraud_probability), 0) AS avg_fraud_probability,
    coalesce(100 * total_fraud / nullif(total_transactions, 0), 0) AS fraud_rate
FROM scored_transactions
