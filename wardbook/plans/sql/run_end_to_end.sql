-- The repairs matter here only in that they move bookings into or out of the year.
-- uses: load_outcomes, clinic_bookings
WITH loaded AS (
    SELECT table_name, row_key FROM load_outcomes WHERE outcome = 'loaded'
), born AS (
    SELECT appointment_id, clinic_name, is_active, if(
        appointment_date < date_of_birth,
        date_of_birth + 16 + 14 * row_number() OVER by_date::INT,
        appointment_date
    ) AS day
    FROM clinic_bookings
    JOIN patients USING (patient_id)
    SEMI JOIN loaded ON table_name = 'appointments' AND row_key = appointment_id::TEXT
    WINDOW by_date AS (PARTITION BY patient_id ORDER BY appointment_date, appointment_id)
), counted AS (
    SELECT clinic_name, upper(rtrim(diagnosis_code, ' ')) AS code, count(*) AS n
    FROM cases
    SEMI JOIN loaded ON table_name = 'cases' AND row_key = case_id::TEXT
    JOIN born USING (appointment_id)
    WHERE is_active AND year(day + if(isodow(day) > 5, 2, 0)) = 2025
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
