WITH uses AS (
    SELECT
        unnest(['channel', 'ip_country', 'kyc_tier']) AS feature,
        unnest([channel, ip_country, kyc_tier]) AS category,
        1 AS n
    FROM training_transactions
    WHERE is_fraud IN (0, 1)
    UNION ALL
    SELECT unnest(['channel', 'ip_country', 'kyc_tier']), NULL, 0
)
SELECT
    feature, category, sum(n)::bigint AS row_count,
    (row_number() OVER (PARTITION BY feature ORDER BY category IS NULL, sum(n) DESC, category) - 1)::int
        AS category_index
FROM uses
GROUP BY feature, category
