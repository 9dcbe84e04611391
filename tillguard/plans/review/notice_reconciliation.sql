-- uses: first_stored
WITH payments AS (
    SELECT
        transaction_id, record_id,
        CASE action WHEN 'blocked' THEN 'block' WHEN 'alerted' THEN 'alert' END AS expected_kind
    FROM first_stored
)
SELECT
    transaction_id, expected_kind,
    count(notice_id) AS notice_count,
    count(*) FILTER (kind = expected_kind) AS matching_count,
    CASE
        WHEN record_id IS NULL THEN 'unknown_transaction'
        WHEN expected_kind IS NULL THEN 'unexpected'
        WHEN matching_count = 0 THEN 'missing'
        WHEN matching_count > 1 THEN 'repeated'
        ELSE 'ok'
    END AS finding
FROM payments FULL JOIN notification_log USING (transaction_id)
WHERE transaction_id IS NOT NULL AND (expected_kind IS NOT NULL OR notice_id IS NOT NULL)
GROUP BY transaction_id, expected_kind, record_id
