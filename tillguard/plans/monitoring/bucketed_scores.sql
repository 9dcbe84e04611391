SELECT
    fraud_probability, is_fraud,
    if(
        fraud_probability >= 0 AND fraud_probability < 1.01,
        '0.' || len([tenth FOR tenth IN range(1, 10) IF tenth / 10 <= fraud_probability]),
        'other'
    ) AS bucket
FROM scored_transactions
