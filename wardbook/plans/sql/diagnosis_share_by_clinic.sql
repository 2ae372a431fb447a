-- uses: year_diagnoses
WITH counted AS (
    SELECT clinic_name, code, count(*) AS n
    FROM year_diagnoses
    JOIN staff ON staff_id = doctor_id
    JOIN clinics USING (clinic_id)
    GROUP BY ALL
)
SELECT
    clinic_name,
    diagnosis_code,
    diagnosis_description,
    n AS diagnosis_count,
    ((200000 * n // sum(n) OVER (PARTITION BY clinic_name) + 1) // 2 * 0.001)::DECIMAL(10, 3)
        AS pct_within_clinic
FROM counted
JOIN diagnosis_types ON diagnosis_code = code
ORDER BY clinic_name, n DESC, code
