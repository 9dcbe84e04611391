SELECT
    coalesce(algorithm, 'N/A') AS algorithm,
    version AS model_version,
    coalesce(columns(['auc_roc', 'accuracy', 'weighted_precision', 'weighted_recall', 'weighted_f1']), 0)
FROM model_metrics
ORDER BY saved_at DESC, version DESC, run_id DESC
LIMIT 1
