-- uses: first_stored, apply_review_decisions, flag_reason_codes
WITH cases AS (
    SELECT
        record_id, s.transaction_id, inserted_at, username, amount_src, fraud_probability, reason_codes,
        s.case_status = 'pending' AS was_queued, r.case_status = 'pending' AS is_queued,
        r.action, r.case_status, r.reviewed_by, r.reviewed_at
    FROM first_stored AS s JOIN apply_review_decisions AS r USING (record_id) JOIN flag_reason_codes USING (record_id)
)
SELECT
    record_id, transaction_id,
    if(was_queued, count(*) FILTER (was_queued) OVER newest_first, NULL) AS ordinal_before,
    if(is_queued, count(*) FILTER (is_queued) OVER newest_first, NULL) AS ordinal_after,
    username, amount_src, fraud_probability, reason_codes, action, case_status, reviewed_by, reviewed_at
FROM cases
WHERE was_queued OR is_queued
WINDOW newest_first AS (ORDER BY inserted_at DESC, record_id DESC)
