-- uses: labelled_bookings
WITH known AS (
    SELECT *, appointment_date <= DATE '2025-10-12' AS is_past
    FROM labelled_bookings SEMI JOIN patients USING (patient_id)
), contacts AS (
    FROM known WHERE if(is_past, status_name = 'Completed', is_active)
)
SELECT
    missed.appointment_id,
    missed.patient_id,
    missed.appointment_date,
    contacts.appointment_id AS next_appointment_id,
    (contacts.appointment_date - missed.appointment_date)::INT AS days_to_next,
    CASE contacts.is_past WHEN true THEN 'seen' WHEN false THEN 'booked' ELSE 'lost' END AS follow_up
FROM (FROM known WHERE is_past AND NOT is_active) AS missed
LEFT JOIN contacts
    ON contacts.patient_id = missed.patient_id
    AND contacts.appointment_date > missed.appointment_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY missed.appointment_id
    ORDER BY contacts.appointment_date, contacts.appointment_time NULLS FIRST, contacts.appointment_id
)
