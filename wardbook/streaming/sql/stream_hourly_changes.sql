SELECT
    date_trunc('hour', changed_at) AS hour_start,
    change_type,
    count(DISTINCT change_id) AS change_count,
    count(DISTINCT change_id) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_count
FROM appointment_changes
GROUP BY ALL
