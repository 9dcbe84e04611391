SELECT
    time_bucket(INTERVAL 5 MINUTE, inserted_at, TIMESTAMPTZ '2000-01-01 00:00:00Z') AS bucket_start,
    count(*) AS total, count(*) FILTER (prediction = 1) AS fraud_count, avg(amount_src) AS avg_amount
FROM scored_transactions
GROUP BY bucket_start
