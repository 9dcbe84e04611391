-- uses: fired_reasons
SELECT
    reason_code,
    count(*) AS fired_count,
    count(*) FILTER (list_position(codes, reason_code) <= 4) AS shown_count,
    count(*) FILTER (case_status = 'confirmed') AS confirmed_count,
    count(*) FILTER (case_status = 'false_positive') AS false_positive_count,
    confirmed_count / nullif(confirmed_count + false_positive_count, 0) AS confirmation_rate
FROM (SELECT *, unnest(codes) AS reason_code FROM fired_reasons)
GROUP BY reason_code
