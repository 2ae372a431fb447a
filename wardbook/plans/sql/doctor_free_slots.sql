-- uses: doctor_double_bookings
SELECT doctor_id, appointment_date, unnest(generate_series(28800, 61200, 900))::INT AS free_time
FROM (SELECT DISTINCT doctor_id, appointment_date FROM doctor_double_bookings)
EXCEPT
SELECT doctor_id, appointment_date, appointment_time
FROM appointments
