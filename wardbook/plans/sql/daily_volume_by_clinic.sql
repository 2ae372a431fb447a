-- uses: clinic_bookings
SELECT clinic_name, appointment_date, count(*) AS total_appointments
FROM clinic_bookings
WHERE is_active AND year(appointment_date) = 2025
GROUP BY ALL
ORDER BY ALL
