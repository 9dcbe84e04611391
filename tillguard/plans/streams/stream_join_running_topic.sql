-- uses: accepted_features AS features, model_scores
WITH starts AS (
    SELECT
        shard,
        max(message_offset) FILTER (received_at <= (SELECT max_by(saved_at, version) FROM saved_models)) AS start_after
    FROM decode_messages
    GROUP BY shard
), records AS (
    SELECT *, coalesce(message_offset > start_after, true) AS is_read FROM decode_messages JOIN starts USING (shard)
), stored AS (
    SELECT shard, message_offset, prediction
    FROM model_scores SEMI JOIN (FROM records WHERE is_read) USING (shard, message_offset)
    WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, shard, message_offset) = 1
)
SELECT
    shard, start_after, max(message_offset) AS last_offset,
    count(*) FILTER (NOT is_read) AS skipped_count,
    count(reject_reason) FILTER (is_read) AS rejected_count,
    count(*) FILTER (is_read AND reject_reason IS NULL AND prediction IS NULL) AS repeat_count,
    count(prediction) AS stored_count,
    count(*) FILTER (prediction = 1) AS fraud_count,
    last_offset - coalesce(start_after + 1, min(message_offset)) + 1 - count(*) FILTER (is_read) AS lost_count
FROM records LEFT JOIN stored USING (shard, message_offset)
GROUP BY shard, start_after
