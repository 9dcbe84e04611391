-- uses: decision_effects, first_stored
SELECT
    record_id, s.transaction_id, coalesce(last_action, action) AS action,
    coalesce(last_status, case_status) AS case_status,
    coalesce(last_by, reviewed_by) AS reviewed_by, coalesce(last_at, reviewed_at) AS reviewed_at
FROM scored_transactions AS s
LEFT JOIN (SELECT record_id, decision_effects.* FROM decision_effects JOIN first_stored USING (transaction_id))
    USING (record_id)
