-- uses: current_bookings
SELECT * EXCLUDE last_change_id, date_trunc('month', appointment_date)::DATE AS month_start
FROM current_bookings
