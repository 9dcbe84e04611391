SELECT
    count(*) FILTER (action = 'blocked') AS blocked,
    count(*) FILTER (action = 'alerted') AS alerted,
    count(*) FILTER (action = 'dismissed') AS dismissed
FROM scored_transactions
