SELECT *
FROM patients
WHERE (date_of_birth <= DATE '2025-10-12') IS NOT TRUE
