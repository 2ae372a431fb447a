-- Each known patient's distinct catalogued codes of 2025.
-- uses: year_diagnoses
SELECT DISTINCT patient_id, code
FROM year_diagnoses
SEMI JOIN patients USING (patient_id)
WHERE is_known
