SELECT
    count(*) FILTER (is_fraud IN (0, 1)) AS total_count,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    count(*) FILTER (is_fraud = 0) AS legit_count,
    coalesce(100 * fraud_count / nullif(total_count, 0), 0) AS fraud_percent,
    count(*) - total_count AS unlabelled_count
FROM training_transactions
