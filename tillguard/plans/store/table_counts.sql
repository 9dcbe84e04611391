SELECT
    (SELECT count(*) FROM scored_transactions) AS transactions_count,
    (SELECT count(*) FROM model_metrics) AS metrics_count
