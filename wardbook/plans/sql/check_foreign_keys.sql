-- uses: table_cells
SELECT child.table_name, child.column_name, child.row_key, child.value
FROM table_cells AS child
JOIN (VALUES
    ('staff', 'clinic_id', 'clinics'),
    ('appointments', 'patient_id', 'patients'),
    ('appointments', 'doctor_id', 'staff'),
    ('appointments', 'status_id', 'statuses'),
    ('cases', 'diagnosis_code', 'diagnosis_types'),
    ('cases', 'appointment_id', 'appointments'),
    ('prescriptions', 'appointment_id', 'appointments')
) AS links (table_name, column_name, parent_name) USING (table_name, column_name)
ANTI JOIN table_cells AS parent
    ON parent.table_name = parent_name AND parent.row_key = upper(rtrim(child.value, ' '))
WHERE child.value IS NOT NULL
