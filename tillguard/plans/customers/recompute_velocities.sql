-- uses: first_stored, payment_times
SELECT
    record_id, customer_id, event_time,
    count(*) OVER (PARTITION BY customer_id ORDER BY epoch_us(event_time) RANGE 3600000000 PRECEDING) AS velocity_1h,
    count(*) OVER (PARTITION BY customer_id ORDER BY epoch_us(event_time) RANGE 86400000000 PRECEDING) AS velocity_24h,
    txn_velocity_1h, txn_velocity_24h
FROM first_stored JOIN payment_times USING ("timestamp")
WHERE customer_id IS NOT NULL AND event_time IS NOT NULL
