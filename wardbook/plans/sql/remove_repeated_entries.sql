WITH bookings AS (
    SELECT appointment_id, min(appointment_id) OVER same_entry AS original
    FROM (FROM appointments WHERE COLUMNS(*) IS NOT NULL)
    ANTI JOIN (FROM patients WHERE lower(rtrim(last_name, ' ')) = 'walk-in') USING (patient_id)
    WINDOW same_entry AS (
        PARTITION BY patient_id, doctor_id, appointment_date, appointment_time, status_id
    )
), entries AS (
    SELECT 'appointments' AS table_name, appointment_id AS row_id, original AS kept_row_id
    FROM bookings
    UNION ALL
    SELECT 'cases', case_id, min(case_id) OVER (
        PARTITION BY coalesce(original, appointment_id), lower(rtrim(diagnosis_code, ' '))
    )
    FROM (FROM cases WHERE COLUMNS(*) IS NOT NULL)
    LEFT JOIN bookings USING (appointment_id)
    UNION ALL
    SELECT 'prescriptions', prescription_id, min(prescription_id) OVER (
        PARTITION BY
            coalesce(original, appointment_id), issue_date, expiration_date,
            lower(rtrim(medication_name, ' ')), lower(rtrim(medication_dosage, ' '))
    )
    FROM (FROM prescriptions WHERE COLUMNS(*) IS NOT NULL)
    LEFT JOIN bookings USING (appointment_id)
)
SELECT *
FROM entries
WHERE row_id <> kept_row_id
