-- uses: fraud_stats, latest_run
SELECT
    total_transactions, total_fraud, total_transactions - total_fraud AS total_legit,
    fraud_rate, if(total_transactions = 0, 0, 100 - fraud_rate) AS legit_rate, avg_amount,
    (SELECT count(*) FROM scored_transactions WHERE case_status = 'pending') AS pending_count,
    latest_run.* EXCLUDE (algorithm)
FROM fraud_stats LEFT JOIN latest_run ON true
