SELECT
    * EXCLUDE (waits),
    waits[(len(waits) + 1) // 2] AS median_wait_seconds,
    waits[(9 * len(waits) + 9) // 10] AS p90_wait_seconds
FROM (
    SELECT
        reviewed_by,
        count(*) AS case_count,
        count(*) FILTER (case_status = 'confirmed') AS confirmed_count,
        count(*) FILTER (case_status = 'false_positive') AS false_positive_count,
        avg(CASE case_status WHEN 'confirmed' THEN is_fraud WHEN 'false_positive' THEN 1 - is_fraud END)
            FILTER (is_fraud IN (0, 1)) AS agreement,
        list_sort(list((epoch_us(reviewed_at) - epoch_us(inserted_at)) / 1e6) FILTER (reviewed_at >= inserted_at))
            AS waits
    FROM scored_transactions
    WHERE prediction = 1 AND reviewed_by IS NOT NULL
    GROUP BY reviewed_by
)
