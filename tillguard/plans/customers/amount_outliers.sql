SELECT
    record_id, customer_id, amount_src,
    count(*) OVER earlier AS earlier_count,
    avg(amount_src) OVER earlier AS earlier_mean,
    amount_src / earlier_mean AS ratio,
    prediction
FROM scored_transactions
WHERE customer_id IS NOT NULL AND amount_src > 0
WINDOW earlier AS (
    PARTITION BY customer_id ORDER BY inserted_at, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY earlier_count >= 5 AND amount_src > 5 * earlier_mean
