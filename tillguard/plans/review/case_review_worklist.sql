-- uses: transaction_view, flag_reason_codes
SELECT
    row_number() OVER (ORDER BY inserted_at DESC, record_id DESC)::int AS ordinal,
    record_id, s.transaction_id, coalesce(s.username, '?') AS username, s.email, s.channel,
    coalesce(upper(s.ip_country), '-') AS country, amount_text, probability_text, action_text, reason_codes,
    format('{:.2f}', coalesce(risk_score_internal, 0)) AS risk_text,
    format('{:.2f}', coalesce(ip_risk_score, 0)) AS ip_risk_text,
    format('{:.2f}', coalesce(device_trust_score, 0)) AS device_trust_text,
    txn_velocity_1h, txn_velocity_24h, chargeback_history_count,
    concat_ws(' | ', s.transaction_id, coalesce(s.username, '?'), amount_text) AS case_label
FROM scored_transactions AS s JOIN transaction_view USING (record_id) JOIN flag_reason_codes USING (record_id)
WHERE case_status = 'pending'
QUALIFY ordinal <= 30
