SELECT *
FROM prescriptions
WHERE expiration_date < issue_date
