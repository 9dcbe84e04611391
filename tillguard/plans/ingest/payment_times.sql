-- Every time text in the payment tables, with the instant that it stands for.
SELECT
    "timestamp",
    try_cast(CASE
        WHEN regexp_full_match(trim("timestamp"), '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?')
            THEN trim("timestamp") || 'Z'
        WHEN regexp_full_match(trim("timestamp"), '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN trim("timestamp")
    END AS timestamptz) AS event_time,
    hour(event_time AT TIME ZONE 'UTC')::int AS utc_hour,
    dayofweek(event_time AT TIME ZONE 'UTC')::int + 1 AS utc_weekday
FROM (
    SELECT "timestamp" FROM training_transactions
    UNION SELECT "timestamp" FROM scored_transactions
    UNION SELECT if(json_valid(message_value), message_value, NULL) ->> 'timestamp' FROM wallet_messages
)
