-- The row stored first for each transaction id, and every row without an id.
SELECT * FROM scored_transactions
QUALIFY transaction_id IS NULL OR record_id = min(record_id) OVER (PARTITION BY transaction_id)
