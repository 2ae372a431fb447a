-- The bookings that exist after all changes, with the id of the latest change to each.
SELECT
    appointment_id, patient_id, doctor_id, appointment_date, appointment_time, status_id,
    change_id AS last_change_id
FROM (FROM appointments UNION ALL BY NAME FROM appointment_changes)
QUALIFY change_type IS DISTINCT FROM 'delete' AND 1 = row_number() OVER (
    PARTITION BY appointment_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
)
