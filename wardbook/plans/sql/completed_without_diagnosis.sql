-- uses: labelled_bookings
SELECT appointment_id, patient_id, doctor_id, appointment_date, appointment_time
FROM labelled_bookings
ANTI JOIN cases USING (appointment_id)
WHERE status_name = 'Completed'
ORDER BY appointment_date NULLS FIRST, appointment_time NULLS FIRST, appointment_id
