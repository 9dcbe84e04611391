-- uses: stream_score_transactions, decision_effects
SELECT
    transaction_id, fraud_probability, coalesce(decisions, 0) AS decision_count,
    coalesce(last_action, action) AS action, coalesce(last_status, case_status) AS case_status,
    last_by AS reviewed_by, last_at AS reviewed_at
FROM stream_score_transactions LEFT JOIN decision_effects USING (transaction_id)
WHERE prediction = 1 OR decisions > 0
