-- uses: message_features AS features, model_scores
SELECT
    transaction_id, customer_id, username, email, "timestamp", channel, ip_country, kyc_tier,
    amount_src, ip_risk_score, account_age_days, device_trust_score, chargeback_history_count, risk_score_internal,
    txn_velocity_1h, txn_velocity_24h, corridor_risk, new_device_flag, location_mismatch_flag, is_fraud,
    fraud_probability, prediction, action, case_status
FROM model_scores
WHERE is_current
