-- Steps 1 and 3 always leave no violation, so only steps 2 and 4 can be refused.
-- uses: inactive_cases, requested_times, doctor_double_bookings, appointments_before_birth
-- uses: repaired_bookings
WITH rescheduling AS (
    SELECT
        (SELECT count(*) FROM doctor_double_bookings) AS clashing_before,
        coalesce(sum(n), 0)::BIGINT AS clashing_after
    FROM (
        SELECT count(*) AS n
        FROM repaired_bookings
        WHERE doctor_id IS NOT NULL AND appointment_date IS NOT NULL AND final_time IS NOT NULL
        GROUP BY doctor_id, appointment_date, final_time
    )
    WHERE n > 1
), before_shift AS (
    SELECT appointment_id, doctor_id, patient_id, born_date AS day, if(
        (SELECT clashing_after <= clashing_before FROM rescheduling), final_time, appointment_time
    ) AS seconds
    FROM repaired_bookings
), shifted AS (
    SELECT * REPLACE (day + 2 AS day) FROM before_shift WHERE isodow(before_shift.day) > 5
), colliding AS (
    SELECT appointment_id FROM shifted SEMI JOIN before_shift USING (doctor_id, day, seconds)
    UNION
    SELECT appointment_id FROM shifted SEMI JOIN before_shift USING (patient_id, day, seconds)
)
SELECT
    1 AS step_no,
    'delete_inactive_diagnoses' AS step,
    count(*) AS rows_affected,
    count(*) AS violations_before,
    0 AS violations_after,
    0 AS blocking_conflicts,
    true AS accepted
FROM inactive_cases
UNION ALL
SELECT
    2, 'reschedule_time',
    (SELECT count(*) FROM appointments SEMI JOIN requested_times USING (doctor_id, patient_id)),
    clashing_before, clashing_after, 0, clashing_after <= clashing_before
FROM rescheduling
UNION ALL
SELECT 3, 'fix_prebirth_dates', count(*), count(*), 0, 0, true
FROM appointments_before_birth
UNION ALL
SELECT
    4, 'shift_weekend_appointments', count(*), count(*), 0,
    count(colliding.appointment_id), count(colliding.appointment_id) = 0
FROM shifted
LEFT JOIN colliding USING (appointment_id)
