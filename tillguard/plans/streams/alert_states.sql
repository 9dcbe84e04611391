-- uses: alert_rows
SELECT transaction_id, record_id, alerted_at, expires_at, if(is_live, 'active', 'expired') AS status FROM alert_rows
