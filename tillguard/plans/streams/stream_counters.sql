-- uses: fraud_stats
SELECT total_transactions, total_fraud AS total_frauds, fraud_rate FROM fraud_stats
