-- uses: aged_diagnoses
WITH counted AS (
    SELECT age_band, gender, code AS diagnosis_code, count(*) AS diagnosis_count
    FROM aged_diagnoses
    GROUP BY ALL
)
SELECT
    *,
    dense_rank() OVER (PARTITION BY age_band, gender ORDER BY diagnosis_count DESC)::INT
        AS diagnosis_rank
FROM counted
QUALIFY diagnosis_rank <= 5
