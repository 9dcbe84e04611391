-- uses: tripped_rules
WITH labelled AS (SELECT * FROM tripped_rules WHERE is_fraud IN (0, 1))
SELECT
    reason_code,
    count(is_fraud) AS fired_count,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    count(*) FILTER (is_fraud = 1 AND prediction IS DISTINCT FROM 1) AS unflagged_fraud,
    avg(is_fraud) AS fraud_share,
    fraud_share / (SELECT nullif(avg(is_fraud), 0) FROM labelled) AS lift
FROM (
    SELECT unnest([
        'model_confidence', 'amount_very_high', 'amount_high', 'risk_high', 'risk_elevated', 'ip_risk',
        'device_untrusted', 'new_device', 'location_mismatch', 'velocity_1h_high', 'velocity_1h_elevated',
        'velocity_24h', 'chargebacks', 'corridor_risk'
    ]) AS reason_code
)
LEFT JOIN (SELECT unnest(fired) AS reason_code, is_fraud, prediction FROM labelled) USING (reason_code)
GROUP BY reason_code
