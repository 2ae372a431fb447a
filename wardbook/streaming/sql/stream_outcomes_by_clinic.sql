-- uses: current_bookings, recode_values
SELECT
    clinic_name,
    count(*) AS total_appointments,
    count(*) FILTER (status_name = 'Canceled') AS canceled_count,
    count(*) FILTER (status_name = 'No-Show') AS no_show_count,
    count(*) FILTER (status_name = 'Completed') AS completed_count,
    count(*) FILTER (status_name IN ('Checked In', 'Confirmed', 'Scheduled', 'Rescheduled'))
        AS pending_count
FROM current_bookings
JOIN recode_values USING (status_id)
JOIN staff ON staff_id = doctor_id
JOIN clinics USING (clinic_id)
WHERE appointment_date <= DATE '2025-12-31'
GROUP BY ALL
