-- Every stored payment with the codes of all the rules that it trips.
SELECT *, [code FOR code IN [
    CASE WHEN fraud_probability > 0.7 THEN 'model_confidence' END,
    CASE WHEN amount_src > 3000 THEN 'amount_very_high' WHEN amount_src > 1000 THEN 'amount_high' END,
    CASE WHEN risk_score_internal > 0.6 THEN 'risk_high' WHEN risk_score_internal > 0.4 THEN 'risk_elevated' END,
    CASE WHEN ip_risk_score > 0.5 THEN 'ip_risk' END,
    CASE WHEN nullif(device_trust_score, 0) < 0.3 THEN 'device_untrusted' END,
    CASE WHEN new_device_flag != 0 THEN 'new_device' END,
    CASE WHEN location_mismatch_flag != 0 THEN 'location_mismatch' END,
    CASE WHEN txn_velocity_1h >= 5 THEN 'velocity_1h_high' WHEN txn_velocity_1h >= 3 THEN 'velocity_1h_elevated' END,
    CASE WHEN txn_velocity_24h >= 15 THEN 'velocity_24h' END,
    CASE WHEN chargeback_history_count >= 2 THEN 'chargebacks' END,
    CASE WHEN corridor_risk > 0.5 THEN 'corridor_risk' END
] IF code IS NOT NULL] AS fired
FROM scored_transactions
