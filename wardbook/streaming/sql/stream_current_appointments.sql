-- uses: current_bookings
SELECT * FROM current_bookings
