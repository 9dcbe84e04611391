-- All pairs of customers who share a device or address that is not public.
WITH uses AS (
    SELECT customer_id, 'device' AS kind, device_id AS handle FROM training_transactions
    UNION SELECT customer_id, 'address', ip_address FROM training_transactions
), shared AS (
    SELECT * FROM uses
    WHERE customer_id IS NOT NULL AND handle != ''
    QUALIFY count(*) OVER (PARTITION BY kind, handle) <= 50
)
SELECT DISTINCT one.customer_id, other.customer_id AS partner
FROM shared AS one JOIN shared AS other USING (kind, handle)
WHERE one.customer_id != other.customer_id
