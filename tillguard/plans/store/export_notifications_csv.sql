SELECT
    row_number() OVER (ORDER BY created_at DESC, notice_id DESC) AS ordinal,
    notice_id, nullif(kind, '') AS kind, nullif(recipient, '') AS recipient, nullif(username, '') AS username,
    nullif(subject, '') AS subject, nullif(body, '') AS body, nullif(transaction_id, '') AS transaction_id,
    amount, nullif(channel, '') AS channel, fraud_probability, nullif(action, '') AS action,
    nullif(status, '') AS status, created_at
FROM notification_log
