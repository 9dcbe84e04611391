SELECT
    queue_name,
    row_number() OVER (PARTITION BY queue_name ORDER BY inserted_at DESC, record_id DESC)::int AS ordinal,
    record_id, transaction_id, amount_src, fraud_probability, action, case_status, reviewed_by, inserted_at
FROM (
    SELECT 'all' AS queue_name, * FROM scored_transactions
    UNION ALL
    SELECT case_status, * FROM scored_transactions
    WHERE case_status IN ('pending', 'confirmed', 'false_positive', 'under_review')
)
WHERE prediction = 1
QUALIFY ordinal <= 50
