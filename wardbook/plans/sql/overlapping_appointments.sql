SELECT
    appointment_id,
    appointment_date,
    appointment_time,
    count(doctor_id) OVER (
        PARTITION BY doctor_id, appointment_date ORDER BY appointment_time::BIGINT
        RANGE BETWEEN 899 PRECEDING AND 899 FOLLOWING EXCLUDE CURRENT ROW
    ) AS doctor_overlaps,
    count(patient_id) OVER (
        PARTITION BY patient_id, appointment_date ORDER BY appointment_time::BIGINT
        RANGE BETWEEN 899 PRECEDING AND 899 FOLLOWING EXCLUDE CURRENT ROW
    ) AS patient_overlaps
FROM appointments
WHERE appointment_date IS NOT NULL AND appointment_time IS NOT NULL
QUALIFY doctor_overlaps + patient_overlaps > 0
