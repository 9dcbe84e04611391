WITH ranked AS (
    SELECT
        row_number() OVER best_first AS reviewed_count,
        fraud_probability AS lowest_probability,
        (sum(is_fraud) OVER best_first)::bigint AS caught_count,
        coalesce(sum(amount_src) FILTER (is_fraud = 1) OVER best_first, 0) AS caught_amount,
        coalesce(caught_count / nullif(sum(is_fraud) OVER (), 0), 0) AS caught_share
    FROM scored_transactions
    WHERE is_fraud IN (0, 1) AND fraud_probability IS NOT NULL
    WINDOW best_first AS (ORDER BY fraud_probability DESC, record_id DESC)
)
SELECT top_percent::int AS top_percent, ranked.*
FROM (SELECT top_percent, ((SELECT count(*) FROM ranked) * top_percent + 99) // 100 AS reviewed_count
      FROM range(1, 101) AS steps (top_percent))
JOIN ranked USING (reviewed_count)
