SELECT appointment_id, patient_id, date_of_birth, appointment_date
FROM appointments
JOIN patients USING (patient_id)
WHERE appointment_date < date_of_birth
ORDER BY appointment_date, appointment_id
