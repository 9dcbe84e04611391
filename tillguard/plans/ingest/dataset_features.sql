-- uses: payment_times
SELECT
    transaction_id, customer_id, device_id, event_time,
    if(
        regexp_full_match(amount_src, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(amount_src AS double)),
        try_cast(amount_src AS double), 0
    ) AS amount_src,
    if(isfinite(ip_risk_score), ip_risk_score, 0) AS ip_risk_score,
    coalesce(account_age_days, 0)::double AS account_age_days,
    if(isfinite(device_trust_score), device_trust_score, 0) AS device_trust_score,
    coalesce(chargeback_history_count, 0)::double AS chargeback_history_count,
    if(isfinite(risk_score_internal), risk_score_internal, 0) AS risk_score_internal,
    coalesce(txn_velocity_1h, 0)::double AS txn_velocity_1h,
    coalesce(txn_velocity_24h, 0)::double AS txn_velocity_24h,
    if(isfinite(corridor_risk), corridor_risk, 0) AS corridor_risk,
    if(upper(new_device) = 'TRUE', 1, 0) AS new_device_flag,
    if(upper(location_mismatch) = 'TRUE', 1, 0) AS location_mismatch_flag,
    coalesce(utc_hour, 0) AS hour_of_day,
    coalesce(utc_weekday, 0) AS day_of_week,
    channel, ip_country, kyc_tier,
    is_fraud::double AS is_fraud
FROM training_transactions LEFT JOIN payment_times USING ("timestamp")
