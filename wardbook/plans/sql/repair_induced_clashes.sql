-- uses: repaired_bookings
WITH people AS (
    SELECT *
    FROM repaired_bookings
    UNPIVOT (person_id FOR kind IN (doctor_id AS doctor, patient_id AS patient))
), stored AS (
    SELECT kind, person_id, appointment_date, appointment_time, count(*) AS n
    FROM people
    GROUP BY ALL
), repaired (kind, person_id, appointment_date, appointment_time, n) AS (
    SELECT kind, person_id, final_date, final_time, count(*)
    FROM people
    WHERE final_date IS NOT NULL AND final_time IS NOT NULL
    GROUP BY ALL
)
SELECT repaired.* EXCLUDE n, coalesce(stored.n, 0) AS bookings_before, repaired.n AS bookings_after
FROM repaired
LEFT JOIN stored USING (kind, person_id, appointment_date, appointment_time)
WHERE bookings_after >= 2 AND bookings_after > bookings_before
