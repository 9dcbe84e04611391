-- uses: accepted_features
FROM accepted_features
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, shard, message_offset) = 1
