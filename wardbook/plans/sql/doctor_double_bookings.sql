SELECT *
FROM appointments
WHERE doctor_id IS NOT NULL AND appointment_date IS NOT NULL AND appointment_time IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY doctor_id, appointment_date, appointment_time) > 1
ORDER BY doctor_id, appointment_date, appointment_time, appointment_id
