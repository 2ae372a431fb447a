SELECT
    kind,
    person_id,
    appointment_date,
    appointment_time,
    count(*) AS booking_count,
    min(appointment_id) AS first_appointment_id,
    max(appointment_id) AS last_appointment_id
FROM appointments
UNPIVOT (person_id FOR kind IN (doctor_id AS doctor, patient_id AS patient))
WHERE appointment_date IS NOT NULL AND appointment_time IS NOT NULL
GROUP BY ALL
HAVING booking_count > 1
