WITH offsets AS (
    SELECT
        shard, message_offset, count(*) AS copies,
        message_offset - lag(message_offset) OVER earlier - 1 AS gap,
        received_at < max(received_at) OVER earlier AS overtaken
    FROM wallet_messages
    GROUP BY shard, message_offset, received_at
    WINDOW earlier AS (PARTITION BY shard ORDER BY message_offset)
)
SELECT
    shard,
    count(*) AS record_count,
    sum(copies - 1)::bigint AS reread_count,
    min(message_offset) AS first_offset,
    max(message_offset) AS last_offset,
    last_offset - first_offset + 1 - record_count AS lost_count,
    count(*) FILTER (gap > 0) AS gap_count,
    coalesce(max(gap), 0) AS longest_gap,
    count(*) FILTER (overtaken) AS out_of_order_count
FROM offsets
GROUP BY shard
