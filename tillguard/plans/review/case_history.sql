-- uses: valid_decisions, first_stored
SELECT
    decision_id, record_id,
    row_number() OVER earlier AS ordinal,
    coalesce(lag(status_set) OVER earlier, case_status) AS status_before,
    status_set AS status_after,
    coalesce(last_value(action_set IGNORE NULLS) OVER earlier, action) AS action_before,
    coalesce(action_set, action_before) AS action_after,
    decided_by AS reviewed_by,
    decided_at AS valid_from,
    lead(decided_at) OVER earlier AS valid_to
FROM valid_decisions JOIN first_stored USING (transaction_id)
WINDOW earlier AS (
    PARTITION BY record_id ORDER BY decided_at, decision_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
