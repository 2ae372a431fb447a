SELECT appointment_id, patient_id, doctor_id, appointment_date, appointment_time, status_id
FROM appointments
WHERE appointment_date IS NULL
