SELECT
    count(*) AS total,
    count(*) FILTER (kind = 'block') AS block_notices,
    count(*) FILTER (kind = 'alert') AS alert_notices
FROM notification_log
