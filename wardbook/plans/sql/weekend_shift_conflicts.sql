-- uses: weekend_appointments
WITH shifted AS (
    SELECT * REPLACE (appointment_date + 2 AS appointment_date) FROM weekend_appointments
)
SELECT appointment_id
FROM shifted
SEMI JOIN appointments USING (doctor_id, appointment_date, appointment_time)
UNION
SELECT appointment_id
FROM shifted
SEMI JOIN appointments USING (patient_id, appointment_date, appointment_time)
