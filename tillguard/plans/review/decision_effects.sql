-- uses: valid_decisions
SELECT
    transaction_id,
    count(*) AS decisions,
    last(status_set ORDER BY decided_at, decision_id) AS last_status,
    last(action_set ORDER BY decided_at, decision_id) FILTER (action_set IS NOT NULL) AS last_action,
    last(decided_by ORDER BY decided_at, decision_id) AS last_by,
    max(decided_at) AS last_at
FROM valid_decisions
GROUP BY transaction_id
