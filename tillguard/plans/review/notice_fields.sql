-- uses: case_history, valid_decisions
SELECT
    decision_id, decision AS kind, s.transaction_id,
    coalesce(email, 'unknown@example.com') AS recipient,
    coalesce(username, 'Customer') AS username,
    coalesce(amount_src, 0) AS amount,
    if(decision = 'block', NULL, coalesce(channel, 'unknown')) AS channel,
    if(decision = 'block', NULL, coalesce(fraud_probability, 0)) AS fraud_probability,
    if(decision = 'block', 'blocked', coalesce(action_before, 'flagged')) AS action,
    'queued' AS status,
    decided_at AS created_at
FROM case_history JOIN valid_decisions USING (decision_id) JOIN scored_transactions AS s USING (record_id)
WHERE decision IN ('block', 'alert')
