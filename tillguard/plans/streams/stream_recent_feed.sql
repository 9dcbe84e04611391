SELECT
    row_number() OVER (ORDER BY inserted_at DESC, record_id DESC)::int AS ordinal,
    record_id, transaction_id, username, channel, amount_src, fraud_probability, action, inserted_at
FROM scored_transactions
QUALIFY ordinal <= 200
