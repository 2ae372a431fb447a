-- uses: with_month_start, merge_appointment_changes, recode_values
SELECT
    clinic_name,
    month_start,
    count(*) FILTER (NOT merged) AS count_before,
    count(*) FILTER (merged) AS count_after
FROM (
    SELECT *, false AS merged FROM with_month_start
    UNION ALL
    SELECT *, true FROM merge_appointment_changes
)
JOIN recode_values USING (status_id)
JOIN staff ON staff_id = doctor_id
JOIN clinics USING (clinic_id)
WHERE status_name NOT IN ('Canceled', 'No-Show') AND month_start IS NOT NULL
GROUP BY ALL
