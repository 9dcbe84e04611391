-- uses: message_bodies
SELECT
    shard, message_offset, received_at, reject_reason,
    body ->> 'transaction_id' AS transaction_id,
    body ->> 'customer_id' AS customer_id,
    body ->> 'username' AS username,
    body ->> 'email' AS email,
    body ->> 'timestamp' AS "timestamp",
    try_cast((body -> 'ingestion_time')::varchar AS double) AS ingestion_time,
    body ->> 'channel' AS channel,
    try_cast((body -> 'amount_src')::varchar AS double) AS amount_src,
    body ->> 'new_device' AS new_device,
    body ->> 'ip_country' AS ip_country,
    body ->> 'location_mismatch' AS location_mismatch,
    try_cast((body -> 'ip_risk_score')::varchar AS double) AS ip_risk_score,
    body ->> 'kyc_tier' AS kyc_tier,
    try_cast(regexp_extract((body -> 'account_age_days')::varchar, '^-?\d+$') AS int) AS account_age_days,
    try_cast((body -> 'device_trust_score')::varchar AS double) AS device_trust_score,
    try_cast(regexp_extract((body -> 'chargeback_history_count')::varchar, '^-?\d+$') AS int)
        AS chargeback_history_count,
    try_cast((body -> 'risk_score_internal')::varchar AS double) AS risk_score_internal,
    try_cast(regexp_extract((body -> 'txn_velocity_1h')::varchar, '^-?\d+$') AS int) AS txn_velocity_1h,
    try_cast(regexp_extract((body -> 'txn_velocity_24h')::varchar, '^-?\d+$') AS int) AS txn_velocity_24h,
    try_cast((body -> 'corridor_risk')::varchar AS double) AS corridor_risk,
    try_cast(regexp_extract((body -> 'is_fraud')::varchar, '^-?\d+$') AS int) AS is_fraud
FROM message_bodies
