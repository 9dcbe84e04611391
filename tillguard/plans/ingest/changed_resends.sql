-- uses: decode_messages
SELECT
    transaction_id,
    count(*) AS copies,
    concat_ws(
        '; ',
        if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
        if(count(DISTINCT [username]) > 1, 'username', NULL),
        if(count(DISTINCT [email]) > 1, 'email', NULL),
        if(count(DISTINCT ["timestamp"]) > 1, 'timestamp', NULL),
        if(count(DISTINCT [channel]) > 1, 'channel', NULL),
        if(count(DISTINCT [amount_src]) > 1, 'amount_src', NULL),
        if(count(DISTINCT [new_device]) > 1, 'new_device', NULL),
        if(count(DISTINCT [ip_country]) > 1, 'ip_country', NULL),
        if(count(DISTINCT [location_mismatch]) > 1, 'location_mismatch', NULL),
        if(count(DISTINCT [ip_risk_score]) > 1, 'ip_risk_score', NULL),
        if(count(DISTINCT [kyc_tier]) > 1, 'kyc_tier', NULL),
        if(count(DISTINCT [account_age_days]) > 1, 'account_age_days', NULL),
        if(count(DISTINCT [device_trust_score]) > 1, 'device_trust_score', NULL),
        if(count(DISTINCT [chargeback_history_count]) > 1, 'chargeback_history_count', NULL),
        if(count(DISTINCT [risk_score_internal]) > 1, 'risk_score_internal', NULL),
        if(count(DISTINCT [txn_velocity_1h]) > 1, 'txn_velocity_1h', NULL),
        if(count(DISTINCT [txn_velocity_24h]) > 1, 'txn_velocity_24h', NULL),
        if(count(DISTINCT [corridor_risk]) > 1, 'corridor_risk', NULL),
        if(count(DISTINCT [is_fraud]) > 1, 'is_fraud', NULL)
    ) AS differs_in,
    min(received_at) AS first_received,
    max(received_at) AS last_received
FROM decode_messages
WHERE reject_reason IS NULL
GROUP BY transaction_id
HAVING differs_in != ''
