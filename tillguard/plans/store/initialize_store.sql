-- uses: first_stored
SELECT
    count(*) AS transactions_count,
    count(*) - count(transaction_id) AS without_id,
    count(*) FILTER (prediction = 1) AS flagged_count,
    (SELECT count(*) FROM scored_transactions) - count(*) AS duplicates_removed,
    (SELECT count(*) FROM model_metrics) AS metrics_count
FROM first_stored
