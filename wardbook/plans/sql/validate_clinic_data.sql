-- uses: null_appointment_dates, invalid_birth_dates, inactive_diagnoses, doctor_double_bookings
-- uses: patient_double_bookings, completed_without_diagnosis, appointments_before_birth
-- uses: after_hours_appointments, weekend_appointments
SELECT 'null_appointment_dates' AS check_name, count(*) AS finding_count FROM null_appointment_dates
UNION ALL SELECT 'invalid_birth_dates', count(*) FROM invalid_birth_dates
UNION ALL SELECT 'inactive_diagnoses', count(*) FROM inactive_diagnoses
UNION ALL SELECT 'doctor_double_bookings', count(*) FROM doctor_double_bookings
UNION ALL SELECT 'patient_double_bookings', count(*) FROM patient_double_bookings
UNION ALL SELECT 'completed_without_diagnosis', count(*) FROM completed_without_diagnosis
UNION ALL SELECT 'appointments_before_birth', count(*) FROM appointments_before_birth
UNION ALL SELECT 'after_hours_appointments', count(*) FROM after_hours_appointments
UNION ALL SELECT 'weekend_appointments', count(*) FROM weekend_appointments
