SELECT *
FROM patients
WHERE lower(rtrim(gender, ' ')) NOT IN ('male', 'female', 'other')
