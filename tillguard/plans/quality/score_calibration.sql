-- uses: bucketed_scores
SELECT
    bucket, count(*) AS row_count, sum(is_fraud)::bigint AS positives, avg(fraud_probability) AS mean_probability,
    positives / row_count AS observed_rate, avg((fraud_probability - is_fraud) ** 2) AS brier_score
FROM bucketed_scores
WHERE is_fraud IN (0, 1) AND fraud_probability BETWEEN 0 AND 1
GROUP BY bucket
