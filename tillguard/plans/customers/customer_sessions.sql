-- Every run of a customer's rows with no gap above 24 hours, and whether it is still open.
WITH gaps AS (
    SELECT
        coalesce(customer_id, 'unknown') AS customer, inserted_at, prediction, amount_src,
        inserted_at > lag(inserted_at) OVER (PARTITION BY customer ORDER BY inserted_at) + INTERVAL 24 HOUR AS restarts
    FROM scored_transactions
), numbered AS (
    SELECT *, count(*) FILTER (restarts) OVER (PARTITION BY customer ORDER BY inserted_at) AS spell FROM gaps
)
SELECT
    customer AS customer_id,
    count(*) AS transaction_count,
    count(*) FILTER (prediction = 1) AS fraud_count,
    sum(coalesce(amount_src, 0)) AS total_amount,
    total_amount / transaction_count AS avg_amount,
    min(inserted_at) AS first_seen,
    max(inserted_at) AS last_seen,
    last_seen + INTERVAL 24 HOUR >= (SELECT max(inserted_at) FROM scored_transactions) AS is_open
FROM numbered
GROUP BY customer, spell
