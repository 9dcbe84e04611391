SELECT
    record_id, username, email, channel, ip_country,
    format('${:,.2f}', coalesce(amount_src, 0)) AS amount_text,
    format('{:.4f}', coalesce(fraud_probability, 0)) AS probability_text,
    coalesce(upper(replace(action, '_', ' ')), '-') AS action_text,
    if(prediction = 1, 'FRAUD', 'Legit') AS status_text
FROM scored_transactions
