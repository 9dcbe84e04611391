-- The newest flagged row of each transaction id.
SELECT
    *, inserted_at AS alerted_at, inserted_at + INTERVAL 3600 SECOND AS expires_at,
    expires_at > (SELECT max(inserted_at) FROM scored_transactions) AS is_live
FROM scored_transactions
WHERE prediction = 1 AND transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY inserted_at DESC, record_id DESC) = 1
