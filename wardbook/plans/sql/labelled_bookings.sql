-- Every booking with its label in standard spelling; is_active is null without a known status.
-- uses: recode_values
SELECT
    appointments.*,
    date_trunc('month', appointment_date)::DATE AS month_start,
    status_name,
    status_name NOT IN ('Canceled', 'No-Show') AS is_active
FROM appointments
LEFT JOIN recode_values USING (status_id)
