SELECT 'clinics' AS table_name, count(*) AS row_count FROM clinics
UNION ALL SELECT 'staff', count(*) FROM staff
UNION ALL SELECT 'patients', count(*) FROM patients
UNION ALL SELECT 'statuses', count(*) FROM statuses
UNION ALL SELECT 'appointments', count(*) FROM appointments
UNION ALL SELECT 'diagnosis_types', count(*) FROM diagnosis_types
UNION ALL SELECT 'cases', count(*) FROM cases
UNION ALL SELECT 'prescriptions', count(*) FROM prescriptions
