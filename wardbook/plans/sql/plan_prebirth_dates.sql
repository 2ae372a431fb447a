-- uses: appointments_before_birth
SELECT
    appointment_id,
    date_of_birth,
    row_number() OVER (PARTITION BY patient_id ORDER BY appointment_date, appointment_id)::INT
        AS rn,
    date_of_birth + 30 + 14 * (rn - 1) AS new_appointment_date
FROM appointments_before_birth
ORDER BY rn, appointment_id
