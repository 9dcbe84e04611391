-- Each topic record once, with its JSON object if it is accepted.
SELECT
    shard, message_offset, received_at,
    CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN coalesce(document ->> 'transaction_id', '') = '' THEN 'missing_id'
    END AS reject_reason,
    if(reject_reason IS NULL, document, NULL) AS body
FROM (SELECT DISTINCT *, if(json_valid(message_value), message_value, NULL)::json AS document FROM wallet_messages)
