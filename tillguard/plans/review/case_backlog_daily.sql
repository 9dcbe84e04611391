WITH cases AS (
    SELECT
        (inserted_at AT TIME ZONE 'UTC')::date AS opens,
        CASE WHEN case_status IN ('confirmed', 'false_positive')
            THEN greatest(opens, (reviewed_at AT TIME ZONE 'UTC')::date)
        END AS closes
    FROM scored_transactions
    WHERE prediction = 1
)
SELECT
    report_date,
    (SELECT count(*) FROM cases WHERE opens = report_date) AS opened,
    (SELECT count(*) FROM cases WHERE closes = report_date) AS closed,
    (SELECT count(*) FROM cases WHERE opens <= report_date AND coalesce(closes > report_date, true)) AS still_open
FROM (SELECT opens AS report_date FROM cases UNION SELECT closes FROM cases WHERE closes IS NOT NULL)
