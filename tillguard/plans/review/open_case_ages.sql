SELECT
    action,
    list_max([band FOR band IN [0, 1, 4, 24, 72, 168] IF inserted_at + to_hours(band) <= latest]) AS min_age_hours,
    count(*) AS case_count,
    coalesce(sum(amount_src), 0) AS amount_at_stake,
    min(inserted_at) AS oldest
FROM (SELECT *, max(inserted_at) OVER () AS latest FROM scored_transactions)
WHERE prediction = 1 AND coalesce(case_status, '') NOT IN ('confirmed', 'false_positive')
GROUP BY action, min_age_hours
