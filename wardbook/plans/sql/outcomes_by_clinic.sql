-- uses: clinic_bookings
SELECT
    clinic_name,
    count(*) AS total_appointments,
    count(*) FILTER (status_name = 'Canceled') AS canceled_count,
    count(*) FILTER (status_name = 'No-Show') AS no_show_count,
    count(*) FILTER (status_name = 'Completed') AS completed_count,
    count(*) FILTER (status_name IN ('Checked In', 'Confirmed', 'Scheduled', 'Rescheduled'))
        AS pending_count
FROM clinic_bookings
WHERE status_name IS NOT NULL AND appointment_date <= DATE '2025-10-12'
GROUP BY ALL
ORDER BY ALL
