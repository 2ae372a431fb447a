-- uses: inactive_cases
SELECT * EXCLUDE case_id
FROM inactive_cases
WHERE diagnosis_code IS NOT NULL
