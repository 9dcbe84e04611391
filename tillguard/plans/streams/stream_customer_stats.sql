-- uses: customer_stats
SELECT * EXCLUDE (first_seen) FROM customer_stats
