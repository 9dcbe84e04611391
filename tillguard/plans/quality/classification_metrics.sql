SELECT
    true_positives, false_positives, true_negatives, false_negatives, accuracy,
    fraud_share * fraud_precision + (1 - fraud_share) * legit_precision AS weighted_precision,
    fraud_share * fraud_recall + (1 - fraud_share) * legit_recall AS weighted_recall,
    fraud_share * fraud_f1 + (1 - fraud_share) * legit_f1 AS weighted_f1,
    fraud_precision, fraud_recall, fraud_f1
FROM (
    SELECT
        count(*) FILTER (prediction = 1 AND is_fraud = 1) AS true_positives,
        count(*) FILTER (prediction = 1 AND is_fraud = 0) AS false_positives,
        count(*) FILTER (prediction = 0 AND is_fraud = 0) AS true_negatives,
        count(*) FILTER (prediction = 0 AND is_fraud = 1) AS false_negatives,
        coalesce(avg((prediction = is_fraud)::int), 0) AS accuracy,
        coalesce(avg(is_fraud), 0) AS fraud_share,
        coalesce(avg(is_fraud) FILTER (prediction = 1), 0) AS fraud_precision,
        coalesce(avg(prediction) FILTER (is_fraud = 1), 0) AS fraud_recall,
        coalesce(avg(1 - is_fraud) FILTER (prediction = 0), 0) AS legit_precision,
        coalesce(avg(1 - prediction) FILTER (is_fraud = 0), 0) AS legit_recall,
        coalesce(2 * fraud_precision * fraud_recall / nullif(fraud_precision + fraud_recall, 0), 0) AS fraud_f1,
        coalesce(2 * legit_precision * legit_recall / nullif(legit_precision + legit_recall, 0), 0) AS legit_f1
    FROM scored_transactions
    WHERE is_fraud IN (0, 1) AND prediction IN (0, 1)
)
