SELECT *
FROM appointments
WHERE appointment_time NOT BETWEEN 28800 AND 61200
