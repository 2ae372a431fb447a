-- uses: patient_codes
SELECT
    patient_id,
    first_name,
    last_name,
    len(entries) AS diagnosis_count,
    array_to_string(entries, '; ') AS diagnoses_list
FROM (
    SELECT patient_id, list(concat(code, ' - ', diagnosis_description) ORDER BY code) AS entries
    FROM patient_codes
    JOIN diagnosis_types ON diagnosis_code = code
    GROUP BY ALL
)
JOIN patients USING (patient_id)
WHERE len(entries) > 1
ORDER BY diagnosis_count DESC, last_name NULLS FIRST, first_name NULLS FIRST, patient_id
