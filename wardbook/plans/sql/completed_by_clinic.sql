-- uses: clinic_bookings
SELECT
    clinic_id,
    clinic_name,
    count(*) FILTER (status_name = 'Completed') AS total_completed_appointments
FROM clinics
LEFT JOIN clinic_bookings USING (clinic_id, clinic_name)
GROUP BY ALL
ORDER BY clinic_name, clinic_id
