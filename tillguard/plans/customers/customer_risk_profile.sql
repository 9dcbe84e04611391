SELECT
    coalesce(customer_id, 'unknown') AS customer_id,
    count(*) AS transaction_count,
    count(*) FILTER (prediction = 1) AS fraud_count,
    count(*) FILTER (prediction = 1 AND case_status = 'confirmed') AS confirmed_count,
    count(*) FILTER (prediction = 1 AND case_status = 'false_positive') AS false_positive_count,
    coalesce(sum(amount_src), 0) AS total_amount,
    coalesce(sum(amount_src) FILTER (prediction = 1), 0) AS fraud_amount,
    max(fraud_probability) AS max_probability,
    count(DISTINCT ip_country) AS country_count,
    last(kyc_tier ORDER BY inserted_at, record_id) FILTER (kyc_tier IS NOT NULL) AS kyc_tier,
    min(inserted_at) AS first_seen,
    max(inserted_at) AS last_seen
FROM scored_transactions
GROUP BY 1
