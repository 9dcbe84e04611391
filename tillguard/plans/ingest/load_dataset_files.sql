WITH checked AS (
    SELECT *, regexp_full_match(',' || line, '(,("([^"]|"")*"|([^,"][^,]*)?)){20}') AS accepted
    FROM dataset_lines
    WHERE line != '' AND line != concat(
        'transaction_id,customer_id,timestamp,channel,amount_src,device_id,new_device,ip_address,ip_country,',
        'location_mismatch,ip_risk_score,kyc_tier,account_age_days,device_trust_score,chargeback_history_count,',
        'risk_score_internal,txn_velocity_1h,txn_velocity_24h,corridor_risk,is_fraud'
    )
), cut AS (
    SELECT
        line_id, file_name, accepted,
        [
            nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(if(accepted, ',' || line, NULL), ',("(?:[^"]|"")*"|[^,]*)', 1)
        ] AS texts,
        [
            if(isfinite(number), number, NULL) FOR number IN [
                try_cast(regexp_extract(cell, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS double)
                FOR cell IN texts
            ]
        ] AS doubles,
        [try_cast(regexp_extract(cell, '^ *[+-]?\d+ *$') AS int) FOR cell IN texts] AS ints
    FROM checked
)
SELECT
    line_id, file_name, accepted,
    texts[1] AS transaction_id,
    texts[2] AS customer_id,
    texts[3] AS "timestamp",
    texts[4] AS channel,
    doubles[5] AS amount_src,
    texts[6] AS device_id,
    texts[7] AS new_device,
    texts[8] AS ip_address,
    texts[9] AS ip_country,
    texts[10] AS location_mismatch,
    doubles[11] AS ip_risk_score,
    texts[12] AS kyc_tier,
    ints[13] AS account_age_days,
    doubles[14] AS device_trust_score,
    ints[15] AS chargeback_history_count,
    doubles[16] AS risk_score_internal,
    ints[17] AS txn_velocity_1h,
    ints[18] AS txn_velocity_24h,
    doubles[19] AS corridor_risk,
    ints[20] AS is_fraud
FROM cut
