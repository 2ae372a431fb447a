-- uses: aged_diagnoses
-- A case goes on to the next level for as long as its group has fewer than five patients.
WITH RECURSIVE offered AS (
    SELECT
        patient_id,
        0 AS level,
        code AS diagnosis_code,
        age_band,
        gender,
        clinic_name,
        date_trunc('month', appointment_date)::DATE AS month_start
    FROM aged_diagnoses
    JOIN staff ON staff_id = doctor_id
    JOIN clinics USING (clinic_id)
    UNION ALL
    SELECT
        patient_id,
        level + 1,
        diagnosis_code,
        if(level < 3, age_band, NULL),
        if(level < 2, gender, NULL),
        if(level < 1, clinic_name, NULL),
        NULL
    FROM offered
    WHERE level < 4
    QUALIFY count(DISTINCT patient_id)
        OVER (PARTITION BY diagnosis_code, age_band, gender, clinic_name, month_start) < 5
)
SELECT
    * EXCLUDE patient_id,
    count(*) AS diagnosis_count,
    count(DISTINCT patient_id) AS patient_count
FROM offered
GROUP BY ALL
HAVING patient_count >= 5
