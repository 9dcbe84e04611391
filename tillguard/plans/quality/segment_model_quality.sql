WITH segments AS (
    SELECT
        unnest(['channel', 'ip_country', 'kyc_tier']) AS feature, unnest([channel, ip_country, kyc_tier]) AS category,
        is_fraud, prediction, fraud_probability
    FROM scored_transactions
    WHERE is_fraud IN (0, 1) AND prediction IN (0, 1) AND fraud_probability IS NOT NULL
), ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY feature, category ORDER BY fraud_probability)
            + (count(*) OVER (PARTITION BY feature, category, fraud_probability) - 1) / 2 AS mean_rank
    FROM segments
)
SELECT
    feature, category,
    count(*) FILTER (is_fraud = 1) AS positives,
    count(*) FILTER (is_fraud = 0) AS negatives,
    coalesce(avg(is_fraud) FILTER (prediction = 1), 0) AS fraud_precision,
    coalesce(avg(prediction) FILTER (is_fraud = 1), 0) AS fraud_recall,
    coalesce(avg(prediction) FILTER (is_fraud = 0), 0) AS false_positive_rate,
    0.5 + (avg(mean_rank) FILTER (is_fraud = 1) - avg(mean_rank) FILTER (is_fraud = 0)) / count(*) AS auc_roc
FROM ranked
GROUP BY feature, category
