WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY inserted_at, record_id) AS place
    FROM scored_transactions
), wanted AS (
    SELECT record_id AS case_record_id, customer_id, place, unnest([1, 2, 3, 4, 5]) AS steps_back
    FROM numbered
    WHERE prediction = 1 AND case_status = 'pending'
)
SELECT case_record_id, steps_back, record_id, channel, ip_country, amount_src, action, inserted_at
FROM wanted JOIN numbered ON numbered.customer_id = wanted.customer_id AND numbered.place = wanted.place - steps_back
