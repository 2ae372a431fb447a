-- uses: recode_values
WITH steps AS (
    SELECT
        change_id,
        if(change_type = 'delete', '(deleted)', coalesce(status_name, '(unknown)')) AS to_status,
        lag(to_status, 1, '(new)') OVER in_order AS from_status
    FROM (FROM appointments UNION BY NAME FROM appointment_changes)
    LEFT JOIN recode_values USING (status_id)
    WINDOW in_order AS (PARTITION BY appointment_id ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT
    from_status,
    to_status,
    count(*) AS change_count,
    ((200000 * count(*) // sum(count(*)) OVER (PARTITION BY from_status) + 1) // 2 * 0.001)
        ::DECIMAL(10, 3) AS pct_of_from_status
FROM steps
WHERE change_id IS NOT NULL AND from_status <> to_status
GROUP BY from_status, to_status
