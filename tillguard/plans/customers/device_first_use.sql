-- uses: dataset_features
SELECT
    customer_id, device_id, first_seen,
    count(*) AS use_count,
    bool_or(event_time = first_seen AND new_device_flag = 1) AS marked_new,
    count(*) FILTER (event_time > first_seen AND new_device_flag = 1) AS marked_new_later,
    rank() OVER (PARTITION BY device_id ORDER BY first_seen) - 1 AS earlier_customers
FROM (
    SELECT *, min(event_time) OVER (PARTITION BY customer_id, device_id) AS first_seen
    FROM dataset_features
    WHERE customer_id IS NOT NULL AND device_id IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY customer_id, device_id, first_seen
