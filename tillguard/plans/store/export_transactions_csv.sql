SELECT
    export_type,
    row_number() OVER (PARTITION BY export_type ORDER BY inserted_at DESC, record_id DESC) AS ordinal,
    record_id, nullif(transaction_id, '') AS transaction_id, nullif(username, '') AS username,
    nullif(channel, '') AS channel, amount_src, fraud_probability, nullif(action, '') AS action,
    nullif(case_status, '') AS case_status, inserted_at
FROM (
    SELECT 'all' AS export_type, * FROM scored_transactions
    UNION ALL SELECT 'fraud', * FROM scored_transactions WHERE prediction = 1
    UNION ALL SELECT 'blocked', * FROM scored_transactions WHERE action = 'blocked'
)
