-- uses: customer_sessions
SELECT customer_id, first_seen, last_seen, transaction_count, fraud_count, total_amount
FROM customer_sessions
WHERE NOT is_open
