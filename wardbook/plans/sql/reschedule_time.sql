-- uses: requested_times
SELECT appointments.* REPLACE (coalesce(new_time, appointment_time) AS appointment_time)
FROM appointments
LEFT JOIN requested_times USING (doctor_id, patient_id)
