-- uses: dataset_features AS features, model_scores
SELECT transaction_id, margin, fraud_probability, prediction, action, case_status
FROM model_scores
WHERE is_current
