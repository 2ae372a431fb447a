-- uses: doctor_double_bookings
SELECT *
FROM appointments
SEMI JOIN doctor_double_bookings USING (doctor_id, appointment_date)
