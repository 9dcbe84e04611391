SELECT DISTINCT
    *,
    CASE
        WHEN coalesce(decision, '') NOT IN ('block', 'alert', 'dismiss', 'set_status') THEN 'unknown_decision'
        WHEN decision = 'set_status' AND new_status IS NULL THEN 'missing_status'
        WHEN transaction_id IS NULL THEN 'missing_id'
        WHEN NOT coalesce(transaction_id IN (SELECT transaction_id FROM scored_transactions), false)
            THEN 'unknown_transaction'
    END AS reject_reason
FROM review_decisions
WHERE reject_reason IS NOT NULL
