-- uses: alert_rows
SELECT count(*) AS total_alerts, count(*) FILTER (is_live) AS active_alerts FROM alert_rows
