-- uses: message_bodies, decode_messages, payment_times
WITH fields AS (
    SELECT unnest([
        'transaction_id', 'customer_id', 'username', 'email', 'timestamp', 'ingestion_time', 'channel', 'amount_src',
        'new_device', 'ip_country', 'location_mismatch', 'ip_risk_score', 'kyc_tier', 'account_age_days',
        'device_trust_score', 'chargeback_history_count', 'risk_score_internal', 'txn_velocity_1h',
        'txn_velocity_24h', 'corridor_risk', 'is_fraud'
    ]) AS field_name
), cells AS (
    SELECT
        field_name,
        (body ->> field_name) IS NULL AS is_missing,
        coalesce(CASE field_name
            WHEN 'timestamp' THEN event_time IS NOT NULL
            WHEN 'new_device' THEN upper(new_device) IN ('TRUE', 'FALSE')
            WHEN 'location_mismatch' THEN upper(location_mismatch) IN ('TRUE', 'FALSE')
            WHEN 'channel' THEN channel IN ('atm', 'web', 'mobile')
            WHEN 'kyc_tier' THEN kyc_tier IN ('standard', 'enhanced', 'basic', 'premium')
            WHEN 'is_fraud' THEN is_fraud IN (0, 1)
            ELSE (decoded ->> field_name) IS NOT NULL
        END, false) AS is_valid
    FROM (SELECT *, to_json(message) AS decoded FROM decode_messages AS message WHERE reject_reason IS NULL)
    JOIN message_bodies USING (shard, message_offset)
    LEFT JOIN payment_times USING ("timestamp"), fields
)
SELECT
    field_name,
    count(*) FILTER (is_missing) AS missing_count,
    count(*) FILTER (NOT is_missing AND NOT is_valid) AS invalid_count,
    count(*) FILTER (is_valid) AS valid_count
FROM fields LEFT JOIN cells USING (field_name)
GROUP BY field_name
