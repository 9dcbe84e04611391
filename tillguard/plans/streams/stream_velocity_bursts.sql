-- uses: message_features
SELECT
    customer_id, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(5 * back) AS period_start,
    count(*) AS transaction_count, sum(amount_src) AS total_amount
FROM (SELECT *, unnest(range(12)) AS back FROM message_features)
WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY customer_id, period_start
HAVING count(*) >= 5
