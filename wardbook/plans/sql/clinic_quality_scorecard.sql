-- uses: labelled_bookings
WITH flagged AS (
    SELECT
        appointment_id,
        doctor_id,
        appointment_date IS NULL AS null_date,
        isodow(appointment_date) > 5 AS weekend,
        appointment_time NOT BETWEEN 28800 AND 61200 AS after_hours,
        appointment_date < date_of_birth AS before_birth,
        appointment_date IS NOT NULL AND appointment_time IS NOT NULL AS has_slot,
        has_slot AND count(doctor_id) OVER doctor_slot > 1 AS doctor_clash,
        has_slot AND count(patient_id) OVER patient_slot > 1 AS patient_clash,
        NOT is_active AND case_count IS NOT NULL AS inactive_with_case,
        status_name = 'Completed' AND case_count IS NULL AS completed_without_case
    FROM labelled_bookings
    LEFT JOIN patients USING (patient_id)
    LEFT JOIN (SELECT appointment_id, count(*) AS case_count FROM cases GROUP BY ALL)
        USING (appointment_id)
    WINDOW
        doctor_slot AS (PARTITION BY doctor_id, appointment_date, appointment_time),
        patient_slot AS (PARTITION BY patient_id, appointment_date, appointment_time)
)
SELECT
    clinic_id,
    clinic_name,
    count(appointment_id) AS total_appointments,
    count(*) FILTER (null_date) AS null_date,
    count(*) FILTER (weekend) AS weekend,
    count(*) FILTER (after_hours) AS after_hours,
    count(*) FILTER (before_birth) AS before_birth,
    count(*) FILTER (doctor_clash) AS doctor_clash,
    count(*) FILTER (patient_clash) AS patient_clash,
    count(*) FILTER (inactive_with_case) AS inactive_with_case,
    count(*) FILTER (completed_without_case) AS completed_without_case,
    count(*) FILTER (
        null_date OR weekend OR after_hours OR before_birth OR doctor_clash OR patient_clash
        OR inactive_with_case OR completed_without_case
    ) AS any_problem
FROM clinics
LEFT JOIN staff USING (clinic_id)
LEFT JOIN flagged ON doctor_id = staff_id
GROUP BY clinic_id, clinic_name
