-- uses: transaction_features, message_features
WITH sides AS (
    SELECT false AS is_live, * FROM transaction_features
    UNION ALL BY NAME SELECT true AS is_live, * FROM message_features
), numbers AS (
    SELECT is_live, feature, number
    FROM sides UNPIVOT (number FOR feature IN (
        amount_src, ip_risk_score, account_age_days, device_trust_score, chargeback_history_count,
        risk_score_internal, txn_velocity_1h, txn_velocity_24h, corridor_risk
    ))
), deciles AS (
    SELECT feature, [ascending[(k * len(ascending) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT feature, list(number ORDER BY number) AS ascending FROM numbers WHERE NOT is_live GROUP BY feature)
), binned AS (
    SELECT is_live, feature, len([cut FOR cut IN cuts IF cut < number])::varchar AS bin
    FROM numbers JOIN deciles USING (feature)
    UNION ALL
    SELECT is_live, unnest(['channel', 'ip_country', 'kyc_tier']), unnest([channel, ip_country, kyc_tier]) FROM sides
), shares AS (
    SELECT
        feature, count(*) FILTER (NOT is_live) AS trained, count(*) FILTER (is_live) AS seen,
        (trained + 0.5) / sum(trained + 0.5) OVER (PARTITION BY feature) AS training_share,
        (seen + 0.5) / sum(seen + 0.5) OVER (PARTITION BY feature) AS live_share
    FROM binned
    GROUP BY feature, bin
)
SELECT
    feature, sum(trained)::bigint AS training_count, sum(seen)::bigint AS live_count, count(*) AS bin_count,
    sum((live_share - training_share) * ln(live_share / training_share)) AS stability_index
FROM shares
GROUP BY feature
HAVING training_count > 0 AND live_count > 0
