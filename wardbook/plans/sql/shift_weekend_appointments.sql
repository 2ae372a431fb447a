SELECT * REPLACE (appointment_date + if(isodow(appointment_date) > 5, 2, 0) AS appointment_date)
FROM appointments
