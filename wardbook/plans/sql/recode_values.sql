SELECT
    status_id,
    CASE status_name
        WHEN 'Cancelled' THEN 'Canceled'
        WHEN 'Checked_In' THEN 'Checked In'
        ELSE status_name
    END AS status_name
FROM statuses
