-- uses: stored_features AS features, model_scores
SELECT
    record_id, version AS model_version, fresh.fraud_probability, fresh.prediction,
    if(reviewed_by IS NULL AND reviewed_at IS NULL, fresh.action, kept.action) AS action,
    if(reviewed_by IS NULL AND reviewed_at IS NULL, fresh.case_status, kept.case_status) AS case_status,
    kept.action AS old_action
FROM scored_transactions AS kept JOIN model_scores AS fresh USING (record_id)
WHERE is_current
