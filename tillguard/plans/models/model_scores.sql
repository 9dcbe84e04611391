-- Every row of the table "features" under every saved model.
SELECT
    features.*,
    version, saved_at,
    version = (SELECT max(version) FROM saved_models) AS is_current,
    [
        amount_src, ip_risk_score, account_age_days, device_trust_score, chargeback_history_count,
        risk_score_internal, txn_velocity_1h, txn_velocity_24h, corridor_risk,
        new_device_flag, location_mismatch_flag, hour_of_day, day_of_week,
        coalesce(list_position(channel_labels, channel) - 1, len(channel_labels)),
        coalesce(list_position(ip_country_labels, ip_country) - 1, len(ip_country_labels)),
        coalesce(list_position(kyc_tier_labels, kyc_tier) - 1, len(kyc_tier_labels))
    ] AS inputs,
    [if(stds[i] = 0, 0, weights[i] * (inputs[i] - means[i]) / stds[i]) FOR i IN range(1, 17)] AS contributions,
    intercept + list_sum(contributions) AS margin,
    1 / (1 + exp(-margin)) AS fraud_probability,
    (fraud_probability > threshold)::double AS prediction,
    if(prediction = 0, 'allowed', if(fraud_probability > 0.9, 'pending_block', 'pending_review')) AS action,
    if(prediction = 1, 'pending', NULL) AS case_status
FROM features, saved_models
