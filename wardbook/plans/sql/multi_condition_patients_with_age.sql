-- uses: year_diagnoses
SELECT
    patient_id,
    first_name,
    last_name,
    date_of_birth,
    (2025 - year(date_of_birth))::INT AS patient_age,
    count(DISTINCT code) AS diagnoses_count
FROM year_diagnoses
JOIN patients USING (patient_id)
GROUP BY ALL
HAVING diagnoses_count > 1
ORDER BY diagnoses_count DESC, patient_age DESC NULLS LAST, patient_id
