-- uses: payment_times
SELECT
    record_id, customer_id, lower(trim(ip_country, ' ')) AS country, event_time,
    lag(record_id) OVER history AS previous_record_id,
    lag(country) OVER history AS previous_country,
    lag(event_time) OVER history AS previous_time,
    location_mismatch_flag
FROM scored_transactions JOIN payment_times USING ("timestamp")
WHERE customer_id IS NOT NULL AND event_time IS NOT NULL AND regexp_full_match(country, '[a-z]{2}')
WINDOW history AS (PARTITION BY customer_id ORDER BY event_time, record_id)
QUALIFY country != previous_country AND event_time <= previous_time + INTERVAL 1 HOUR
