-- uses: year_diagnoses
-- The catalogued diagnoses of the year whose patient has a known gender and age at the booking.
WITH aged AS (
    SELECT
        year_diagnoses.*,
        lower(rtrim(gender, ' ')) AS folded,
        (strftime(appointment_date, '%Y%m%d')::INT - strftime(date_of_birth, '%Y%m%d')::INT)
            // 10000 AS age
    FROM year_diagnoses
    JOIN patients USING (patient_id)
    WHERE is_known AND date_of_birth <= appointment_date
)
SELECT
    *,
    CASE
        WHEN age < 18 THEN '0-17'
        WHEN age < 25 THEN '18-24'
        WHEN age < 85 THEN concat((age - 5) // 10, '5-', (age + 5) // 10, '4')
        ELSE '85+'
    END AS age_band,
    upper(folded[1]) || folded[2:] AS gender
FROM aged
WHERE folded IN ('male', 'female', 'other')
