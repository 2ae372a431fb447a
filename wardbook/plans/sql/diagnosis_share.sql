-- uses: year_diagnoses
SELECT
    diagnosis_code,
    diagnosis_description,
    n AS diagnosis_count,
    ((200000 * n // sum(n) OVER () + 1) // 2 * 0.001)::DECIMAL(10, 3) AS pct_of_all_diagnoses
FROM (SELECT code, count(*) AS n FROM year_diagnoses GROUP BY ALL)
JOIN diagnosis_types ON diagnosis_code = code
ORDER BY n DESC, code
