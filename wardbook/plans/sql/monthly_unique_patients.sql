-- uses: clinic_bookings
SELECT clinic_name, month_start, count(DISTINCT patient_id) AS unique_patients
FROM clinic_bookings
WHERE is_active AND appointment_date < DATE '2025-10-12'
GROUP BY ALL
ORDER BY ALL
