-- uses: labelled_bookings
WITH judged AS (
    SELECT
        *,
        (appointment_date < date_of_birth) IS TRUE AS unborn,
        (
            status_name = 'Completed'
            AND date_of_birth <= DATE '2025-10-12'
            AND min(appointment_date) OVER (PARTITION BY patient_id) < date_of_birth
        ) IS TRUE AS listed
    FROM labelled_bookings
    JOIN patients USING (patient_id)
)
SELECT
    appointment_id,
    patient_id,
    date_of_birth,
    appointment_time,
    appointment_date AS old_date,
    if(listed AND unborn, date_of_birth + 16 + 14 * (row_number() OVER in_turn)::INT, appointment_date)
        AS new_date,
    CASE WHEN NOT listed THEN 'not_signed_off' WHEN unborn THEN 'repaired' ELSE 'not_needed' END
        AS outcome
FROM judged
WHERE listed OR unborn
WINDOW in_turn AS (PARTITION BY patient_id, listed, unborn ORDER BY appointment_date, appointment_id)
