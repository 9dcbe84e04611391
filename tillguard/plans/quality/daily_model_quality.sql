SELECT
    *,
    coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS fraud_precision,
    coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS fraud_recall,
    coalesce(sum(true_positives) OVER seven / nullif(sum(true_positives + false_positives) OVER seven, 0), 0)
        AS precision_7d,
    coalesce(sum(true_positives) OVER seven / nullif(sum(true_positives + false_negatives) OVER seven, 0), 0)
        AS recall_7d
FROM (
    SELECT
        (inserted_at AT TIME ZONE 'UTC')::date AS report_date,
        count(*) AS total,
        count(*) FILTER (prediction = 1) / total AS flag_rate,
        count(*) FILTER (prediction = 1 AND is_fraud = 1) AS true_positives,
        count(*) FILTER (prediction = 1 AND is_fraud = 0) AS false_positives,
        count(*) FILTER (prediction = 0 AND is_fraud = 1) AS false_negatives
    FROM scored_transactions
    GROUP BY report_date
)
WINDOW seven AS (ORDER BY report_date RANGE INTERVAL 6 DAY PRECEDING)
