-- uses: numbered_examples AS features, model_scores
WITH judged AS (
    SELECT
        version, is_fraud, prediction,
        max(prediction) FILTER (is_current) OVER (PARTITION BY example) AS current_prediction,
        rank() OVER (PARTITION BY version ORDER BY margin) + (count(*) OVER (PARTITION BY version, margin) - 1) / 2
            AS mean_rank
    FROM model_scores
)
SELECT
    version,
    count(*) FILTER (prediction = 1 AND is_fraud = 1) AS true_positives,
    count(*) FILTER (prediction = 1 AND is_fraud = 0) AS false_positives,
    count(*) FILTER (prediction = 0 AND is_fraud = 0) AS true_negatives,
    count(*) FILTER (prediction = 0 AND is_fraud = 1) AS false_negatives,
    coalesce(avg(is_fraud) FILTER (prediction = 1), 0) AS fraud_precision,
    coalesce(avg(prediction) FILTER (is_fraud = 1), 0) AS fraud_recall,
    0.5 + (avg(mean_rank) FILTER (is_fraud = 1) - avg(mean_rank) FILTER (is_fraud = 0)) / count(*) AS auc_roc,
    count(*) FILTER (prediction != current_prediction) AS disagreements
FROM saved_models LEFT JOIN judged USING (version)
GROUP BY version
