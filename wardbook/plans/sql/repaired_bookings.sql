-- Every booking as stored, with its time and date after each of the repairs.
-- uses: reschedule_time, fix_prebirth_dates
SELECT
    appointments.*,
    reschedule_time.appointment_time AS final_time,
    fix_prebirth_dates.appointment_date AS born_date,
    born_date + if(isodow(born_date) > 5, 2, 0) AS final_date
FROM appointments
JOIN reschedule_time USING (appointment_id)
JOIN fix_prebirth_dates USING (appointment_id)
