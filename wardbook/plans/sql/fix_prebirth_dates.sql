-- uses: plan_prebirth_dates
SELECT appointments.* REPLACE (coalesce(new_appointment_date, appointment_date) AS appointment_date)
FROM appointments
LEFT JOIN plan_prebirth_dates USING (appointment_id)
