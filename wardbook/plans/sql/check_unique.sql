-- uses: table_cells
SELECT table_name, column_name, lower(rtrim(value, ' ')) AS value, count(*) AS row_count
FROM table_cells
WHERE value IS NOT NULL AND table_name || '.' || column_name IN (
    'clinics.clinic_id', 'clinics.phone_number', 'staff.staff_id', 'staff.email',
    'patients.patient_id', 'patients.email', 'statuses.status_id', 'statuses.status_name',
    'appointments.appointment_id', 'diagnosis_types.diagnosis_code', 'cases.case_id',
    'prescriptions.prescription_id'
)
GROUP BY ALL
HAVING count(*) > 1
