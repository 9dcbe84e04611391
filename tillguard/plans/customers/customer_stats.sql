-- uses: customer_sessions
SELECT * EXCLUDE (is_open) FROM customer_sessions WHERE is_open
