-- uses: payment_times
SELECT
    record_id, channel, ip_country, kyc_tier,
    if(isfinite(amount_src), amount_src, 0) AS amount_src,
    if(isfinite(ip_risk_score), ip_risk_score, 0) AS ip_risk_score,
    if(isfinite(account_age_days), account_age_days, 0) AS account_age_days,
    if(isfinite(device_trust_score), device_trust_score, 0) AS device_trust_score,
    if(isfinite(chargeback_history_count), chargeback_history_count, 0) AS chargeback_history_count,
    if(isfinite(risk_score_internal), risk_score_internal, 0) AS risk_score_internal,
    if(isfinite(txn_velocity_1h), txn_velocity_1h, 0) AS txn_velocity_1h,
    if(isfinite(txn_velocity_24h), txn_velocity_24h, 0) AS txn_velocity_24h,
    if(isfinite(corridor_risk), corridor_risk, 0) AS corridor_risk,
    coalesce(new_device_flag, 0) AS new_device_flag,
    coalesce(location_mismatch_flag, 0) AS location_mismatch_flag,
    coalesce(utc_hour, 0) AS hour_of_day,
    coalesce(utc_weekday, 0) AS day_of_week
FROM scored_transactions LEFT JOIN payment_times USING ("timestamp")
