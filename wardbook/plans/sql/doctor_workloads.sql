-- Each doctor who has active bookings in 2025, with their number.
-- uses: labelled_bookings
SELECT staff.*, count(*) AS appointments_count
FROM staff
JOIN labelled_bookings ON doctor_id = staff_id
WHERE is_active AND year(appointment_date) = 2025
GROUP BY ALL
