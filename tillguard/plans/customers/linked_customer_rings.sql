-- uses: customer_links
WITH RECURSIVE reachable AS (
    SELECT customer_id AS member, customer_id FROM customer_links
    UNION
    SELECT member, partner FROM reachable JOIN customer_links USING (customer_id)
)
SELECT
    member AS customer_id,
    min(customer_id) AS ring_id,
    count(*) AS ring_size,
    count(*) FILTER (customer_id IN (SELECT customer_id FROM training_transactions WHERE is_fraud = 1))
        AS fraud_customers
FROM reachable
GROUP BY member
