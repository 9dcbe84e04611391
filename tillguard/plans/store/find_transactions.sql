SELECT
    row_number() OVER (ORDER BY fraud_probability DESC NULLS LAST, record_id DESC)::int AS ordinal,
    record_id, transaction_id, customer_id, amount_src, fraud_probability, action, inserted_at
FROM scored_transactions
WHERE channel = 'web' AND amount_src > 1000
QUALIFY ordinal <= 100
