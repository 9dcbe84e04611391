-- uses: stored_features AS features, model_scores
SELECT
    record_id,
    row_number() OVER (PARTITION BY record_id ORDER BY contribution DESC, place)::int AS ordinal,
    feature, input_value, contribution, margin
FROM (
    SELECT
        record_id, margin,
        unnest(range(16)) AS place, unnest(inputs) AS input_value, unnest(contributions) AS contribution,
        unnest([
            'amount_src', 'ip_risk_score', 'account_age_days', 'device_trust_score', 'chargeback_history_count',
            'risk_score_internal', 'txn_velocity_1h', 'txn_velocity_24h', 'corridor_risk',
            'new_device_flag', 'location_mismatch_flag', 'hour_of_day', 'day_of_week',
            'channel_index', 'ip_country_index', 'kyc_tier_index'
        ]) AS feature
    FROM model_scores
    WHERE is_current AND record_id IN (SELECT record_id FROM scored_transactions WHERE prediction = 1)
)
QUALIFY ordinal <= 3
