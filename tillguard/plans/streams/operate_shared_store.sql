-- uses: first_stored, append_new_transactions, decision_effects
WITH payments AS (
    SELECT record_id AS old_record_id, * FROM first_stored UNION ALL BY NAME FROM append_new_transactions
), notices AS (
    SELECT transaction_id, count(*) AS sent FROM valid_decisions WHERE decision IN ('block', 'alert') GROUP BY ALL
)
SELECT
    transaction_id, old_record_id, customer_id, amount_src, fraud_probability, prediction,
    coalesce(last_action, action) AS action, coalesce(last_status, case_status) AS case_status,
    coalesce(last_by, reviewed_by) AS reviewed_by, coalesce(last_at, reviewed_at) AS reviewed_at,
    coalesce(sent, 0) AS notice_count
FROM payments LEFT JOIN decision_effects USING (transaction_id) LEFT JOIN notices USING (transaction_id)
