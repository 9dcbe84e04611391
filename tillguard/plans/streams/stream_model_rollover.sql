-- uses: message_features AS features, model_scores
SELECT transaction_id, received_at, version AS model_version, fraud_probability, prediction, action
FROM model_scores
WHERE saved_at <= greatest(received_at, (SELECT min(saved_at) FROM saved_models))
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY saved_at DESC, version DESC) = 1
