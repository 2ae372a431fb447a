-- uses: labelled_bookings
SELECT clinic_name, month_start, count(*) FILTER (is_active) AS appointments_count
FROM clinics
LEFT JOIN staff USING (clinic_id)
LEFT JOIN labelled_bookings ON doctor_id = staff_id AND year(appointment_date) = 2025
GROUP BY ALL
ORDER BY ALL NULLS FIRST
