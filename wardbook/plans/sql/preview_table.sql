SELECT *
FROM patients
ORDER BY patient_id
LIMIT 50
