-- The coded cases on active bookings of 2025, and whether the catalogue has their code.
-- uses: labelled_bookings
SELECT
    patient_id,
    doctor_id,
    appointment_date,
    upper(rtrim(diagnosis_code, ' ')) AS code,
    upper(rtrim(diagnosis_code, ' ')) IN (SELECT diagnosis_code FROM diagnosis_types) AS is_known
FROM cases
JOIN labelled_bookings USING (appointment_id)
WHERE is_active AND year(appointment_date) = 2025 AND diagnosis_code IS NOT NULL
