-- Every value of the eight database tables as text, with its table, column and row.
SELECT 'clinics' AS table_name, *
FROM (SELECT clinic_id::TEXT AS row_key, COLUMNS(*)::TEXT FROM clinics)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'staff', *
FROM (SELECT staff_id::TEXT AS row_key, COLUMNS(*)::TEXT FROM staff)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'patients', *
FROM (SELECT patient_id::TEXT AS row_key, COLUMNS(*)::TEXT FROM patients)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'statuses', *
FROM (SELECT status_id::TEXT AS row_key, COLUMNS(*)::TEXT FROM statuses)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'appointments', *
FROM (SELECT appointment_id::TEXT AS row_key, COLUMNS(*)::TEXT FROM appointments)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'diagnosis_types', *
FROM (SELECT diagnosis_code AS row_key, COLUMNS(*)::TEXT FROM diagnosis_types)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'cases', *
FROM (SELECT case_id::TEXT AS row_key, COLUMNS(*)::TEXT FROM cases)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'prescriptions', *
FROM (SELECT prescription_id::TEXT AS row_key, COLUMNS(*)::TEXT FROM prescriptions)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
