-- uses: fraud_stats, action_counts, case_stats, latest_run, notification_stats
WITH channels AS (
    SELECT
        coalesce(channel, 'unknown') AS item, count(*) AS total, count(*) FILTER (prediction = 1) AS fraud_count,
        100 * fraud_count / total AS fraud_rate
    FROM scored_transactions
    GROUP BY item
)
SELECT 'overview' AS section, '' AS item, metric, figure::double AS figure
FROM fraud_stats UNPIVOT (figure FOR metric IN (total_transactions, total_fraud, fraud_rate, avg_amount))
UNION ALL
SELECT 'actions', '', metric, figure FROM action_counts UNPIVOT (figure FOR metric IN (blocked, alerted, dismissed))
UNION ALL
SELECT 'cases', '', case_status, case_count
FROM case_stats
WHERE case_status IN ('pending', 'confirmed', 'false_positive', 'under_review')
UNION ALL
SELECT 'channels', item, metric, figure FROM channels UNPIVOT (figure FOR metric IN (total, fraud_count, fraud_rate))
UNION ALL
SELECT 'model', algorithm, metric, figure
FROM latest_run UNPIVOT (figure FOR metric IN (auc_roc, accuracy, weighted_precision, weighted_recall, weighted_f1))
UNION ALL
SELECT 'notifications', '', metric, figure
FROM notification_stats UNPIVOT (figure FOR metric IN (total, block_notices, alert_notices))
