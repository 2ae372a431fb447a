-- uses: clinic_bookings
SELECT
    clinic_name,
    count(appointment_id) AS total_appointments,
    count(DISTINCT patient_id) AS unique_patients
FROM clinics
LEFT JOIN (FROM clinic_bookings WHERE is_active AND appointment_date < DATE '2025-10-12')
    USING (clinic_id, clinic_name)
GROUP BY ALL
ORDER BY total_appointments DESC, clinic_name
