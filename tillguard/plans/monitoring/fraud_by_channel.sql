SELECT
    channel, count(*) AS total, count(*) FILTER (prediction = 1) AS fraud_count,
    100 * fraud_count / total AS fraud_rate, rank() OVER (ORDER BY fraud_count DESC) AS fraud_rank
FROM scored_transactions
GROUP BY channel
