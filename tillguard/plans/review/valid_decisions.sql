SELECT DISTINCT
    decision_id, transaction_id, decision, decided_at, coalesce(reviewer, 'analyst') AS decided_by,
    CASE decision WHEN 'set_status' THEN new_status WHEN 'dismiss' THEN 'false_positive' ELSE 'confirmed' END
        AS status_set,
    CASE decision WHEN 'block' THEN 'blocked' WHEN 'alert' THEN 'alerted' WHEN 'dismiss' THEN 'dismissed' END
        AS action_set
FROM review_decisions
WHERE decision IN ('block', 'alert', 'dismiss') OR (decision = 'set_status' AND new_status IS NOT NULL)
