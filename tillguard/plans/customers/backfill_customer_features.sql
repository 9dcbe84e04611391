WITH gaps AS (
    SELECT
        *, coalesce(customer_id, 'unknown') AS customer,
        inserted_at > lag(inserted_at) OVER (PARTITION BY customer ORDER BY inserted_at, record_id) + INTERVAL 24 HOUR
            AS restarts
    FROM scored_transactions
), numbered AS (
    SELECT *, count(*) FILTER (restarts) OVER (PARTITION BY customer ORDER BY inserted_at, record_id) AS spell
    FROM gaps
), known AS (
    SELECT
        payment.record_id,
        count(*) FILTER (other.case_status = 'confirmed') AS known_confirmed,
        count(*) FILTER (other.case_status = 'false_positive') AS known_false_positive
    FROM gaps AS payment
    LEFT JOIN (FROM gaps WHERE prediction = 1) AS other
        ON other.customer = payment.customer
        AND other.inserted_at < payment.inserted_at AND other.reviewed_at < payment.inserted_at
    GROUP BY payment.record_id
)
SELECT
    record_id, customer AS customer_id, inserted_at, is_fraud,
    count(*) OVER earlier AS earlier_count,
    count(*) FILTER (prediction = 1) OVER earlier AS earlier_flagged,
    coalesce(sum(amount_src) OVER earlier, 0) AS earlier_amount,
    if(earlier_count = 0, 0, earlier_amount / earlier_count) AS earlier_avg_amount,
    known_confirmed, known_false_positive
FROM numbered JOIN known USING (record_id)
WINDOW earlier AS (
    PARTITION BY customer, spell ORDER BY inserted_at, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
