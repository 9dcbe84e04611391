SELECT
    paid.record_id, customer_id, paid.amount_src, paid.inserted_at,
    stopped.record_id AS block_record_id, stopped.reviewed_at AS blocked_at
FROM scored_transactions AS paid JOIN scored_transactions AS stopped USING (customer_id)
WHERE paid.action = 'allowed' AND stopped.action = 'blocked'
    AND stopped.reviewed_at < paid.inserted_at AND paid.inserted_at <= stopped.reviewed_at + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY paid.record_id ORDER BY blocked_at DESC, block_record_id DESC) = 1
