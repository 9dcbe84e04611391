SELECT
    grouping(channel) = 0 AS by_channel, grouping(ip_country) = 0 AS by_country, grouping(kyc_tier) = 0 AS by_tier,
    channel, ip_country, kyc_tier,
    count(*) AS total,
    count(*) FILTER (prediction = 1) AS fraud_count,
    count(*) FILTER (prediction = 1 AND case_status = 'confirmed') AS confirmed_count,
    count(*) FILTER (prediction = 1 AND case_status = 'false_positive') AS false_positive_count,
    coalesce(sum(amount_src), 0) AS total_amount,
    coalesce(sum(amount_src) FILTER (prediction = 1), 0) AS fraud_amount
FROM scored_transactions
GROUP BY CUBE (channel, ip_country, kyc_tier)
HAVING count(*) > 0
