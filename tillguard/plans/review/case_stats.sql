SELECT case_status, sum(n)::bigint AS case_count
FROM (
    SELECT coalesce(case_status, 'pending') AS case_status, 1 AS n FROM scored_transactions WHERE prediction = 1
    UNION ALL
    SELECT unnest(['pending', 'confirmed', 'false_positive', 'under_review']), 0
)
GROUP BY case_status
