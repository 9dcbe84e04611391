-- uses: transaction_features, category_index
WITH inputs AS (
    SELECT
        f.* EXCLUDE (event_time, channel, ip_country, kyc_tier),
        c.category_index AS channel_index, i.category_index AS ip_country_index, k.category_index AS kyc_tier_index
    FROM transaction_features AS f
    JOIN category_index AS c ON c.feature = 'channel' AND c.category IS NOT DISTINCT FROM channel
    JOIN category_index AS i ON i.feature = 'ip_country' AND i.category IS NOT DISTINCT FROM ip_country
    JOIN category_index AS k ON k.feature = 'kyc_tier' AND k.category IS NOT DISTINCT FROM kyc_tier
    WHERE is_fraud IN (0, 1)
)
SELECT
    transaction_id, is_fraud,
    coalesce(
        (columns(* EXCLUDE (transaction_id, is_fraud)) - avg(columns(* EXCLUDE (transaction_id, is_fraud))) OVER ())
            / nullif(stddev_samp(columns(* EXCLUDE (transaction_id, is_fraud))) OVER (), 0),
        0
    )
FROM inputs
