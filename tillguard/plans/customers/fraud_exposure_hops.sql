-- uses: customer_links
WITH RECURSIVE reached (customer_id, hops, nearest_source) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id FROM training_transactions WHERE is_fraud = 1
    UNION ALL
    SELECT partner, min(hops) + 1, min(nearest_source)
    FROM reached JOIN customer_links USING (customer_id)
    WHERE NOT EXISTS (SELECT * FROM recurring.reached AS seen WHERE seen.customer_id = partner)
    GROUP BY partner
)
SELECT customer_id, hops, nearest_source
FROM (SELECT DISTINCT customer_id FROM training_transactions WHERE customer_id IS NOT NULL)
LEFT JOIN reached USING (customer_id)
