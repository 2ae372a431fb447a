SELECT
    patient_id,
    first_name,
    last_name,
    date_of_birth,
    floor((20251012 - strftime(date_of_birth, '%Y%m%d')::INT) / 10000)::INT AS age
FROM patients
ORDER BY age DESC NULLS LAST, patient_id
