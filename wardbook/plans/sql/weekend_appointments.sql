SELECT *
FROM appointments
WHERE isodow(appointment_date) > 5
