-- uses: message_features AS features, model_scores
SELECT transaction_id, customer_id, received_at, amount_src, fraud_probability, prediction, action, case_status
FROM model_scores ANTI JOIN scored_transactions USING (transaction_id)
WHERE is_current
