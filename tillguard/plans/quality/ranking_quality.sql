WITH points AS (
    SELECT
        fraud_probability,
        sum(sum(is_fraud)) OVER (ORDER BY fraud_probability DESC) AS hits,
        sum(sum(1 - is_fraud)) OVER (ORDER BY fraud_probability DESC) AS false_alarms,
        hits / (hits + false_alarms) AS purity
    FROM scored_transactions
    WHERE is_fraud IN (0, 1) AND fraud_probability IS NOT NULL
    GROUP BY fraud_probability
), strips AS (
    SELECT
        hits, false_alarms,
        (false_alarms - lag(false_alarms, 1, 0) OVER curve) * (hits + lag(hits, 1, 0) OVER curve) / 2 AS roc,
        (hits - lag(hits, 1, 0) OVER curve) * (purity + lag(purity, 1, purity) OVER curve) / 2 AS pr
    FROM points
    WINDOW curve AS (ORDER BY fraud_probability DESC)
)
SELECT
    coalesce(max(hits), 0)::bigint AS positives,
    coalesce(max(false_alarms), 0)::bigint AS negatives,
    if(least(positives, negatives) > 0, sum(roc) / positives / negatives, NULL) AS auc_roc,
    if(least(positives, negatives) > 0, sum(pr) / positives, NULL) AS auc_pr
FROM strips
