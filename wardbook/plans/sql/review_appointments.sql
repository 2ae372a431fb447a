-- uses: plan_prebirth_dates
SELECT
    phase,
    appointment_id,
    patient_id,
    date_of_birth,
    if(phase = 'before', appointments.appointment_date, new_appointment_date) AS appointment_date,
    appointment_time
FROM (SELECT *, unnest(['before', 'after']) AS phase FROM plan_prebirth_dates)
JOIN appointments USING (appointment_id)
ORDER BY 5, appointment_id
