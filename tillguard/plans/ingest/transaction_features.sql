-- uses: dataset_features
SELECT * EXCLUDE (customer_id, device_id) FROM dataset_features
