-- uses: alert_rows
SELECT
    row_number() OVER (ORDER BY alerted_at DESC, record_id DESC)::int AS ordinal,
    transaction_id, record_id, username, email, channel, amount_src, fraud_probability, alerted_at, expires_at
FROM alert_rows
WHERE is_live
QUALIFY ordinal <= 50
