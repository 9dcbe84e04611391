SELECT
    transaction_id, count(record_id) OVER (PARTITION BY transaction_id) AS matches,
    record_id, customer_id, amount_src, fraud_probability, action, case_status, inserted_at
FROM (SELECT DISTINCT transaction_id FROM review_decisions WHERE transaction_id IS NOT NULL)
LEFT JOIN scored_transactions USING (transaction_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY record_id) = 1
