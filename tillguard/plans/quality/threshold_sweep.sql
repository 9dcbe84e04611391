SELECT
    threshold_percent::int AS threshold_percent,
    count(*) FILTER (is_flagged AND is_fraud = 1) AS true_positives,
    count(*) FILTER (is_flagged AND is_fraud = 0) AS false_positives,
    count(*) FILTER (NOT is_flagged AND is_fraud = 1) AS false_negatives,
    count(*) FILTER (NOT is_flagged AND is_fraud = 0) AS true_negatives,
    coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS fraud_precision,
    coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS fraud_recall,
    coalesce(2 * fraud_precision * fraud_recall / nullif(fraud_precision + fraud_recall, 0), 0) AS fraud_f1,
    coalesce(sum(amount_src) FILTER (is_flagged AND is_fraud = 1), 0) AS caught_amount
FROM (
    SELECT threshold_percent, is_fraud, amount_src, fraud_probability > threshold_percent / 100 AS is_flagged
    FROM range(1, 100) AS steps (threshold_percent) LEFT JOIN scored_transactions ON true
)
GROUP BY threshold_percent
