SELECT
    appointment_id,
    count(change_id) OVER in_order::INT AS version_no,
    patient_id,
    doctor_id,
    appointment_date,
    appointment_time,
    status_id,
    changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to
FROM (FROM appointments UNION BY NAME FROM appointment_changes)
WINDOW in_order AS (PARTITION BY appointment_id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY change_type IS DISTINCT FROM 'delete'
