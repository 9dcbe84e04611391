-- uses: dataset_features
SELECT row_number() OVER () AS example, * FROM dataset_features WHERE is_fraud IN (0, 1)
