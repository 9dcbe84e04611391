SELECT
    row_number() OVER (ORDER BY created_at DESC, notice_id DESC)::int AS ordinal,
    notice_id, kind, transaction_id, recipient, username, subject, amount,
    upper(replace(coalesce(action, 'flagged'), '_', ' ')) AS action_text, created_at
FROM notification_log
QUALIFY ordinal <= 20
