-- uses: table_cells
SELECT table_name, column_name, row_key, length(value)::INT AS length
FROM table_cells
JOIN (VALUES
    ('clinics', 'clinic_name', 100), ('clinics', 'street_address', 255), ('clinics', 'city', 50),
    ('clinics', 'zip_code', 10), ('clinics', 'phone_number', 20),
    ('staff', 'first_name', 50), ('staff', 'last_name', 50), ('staff', 'specialization', 100),
    ('staff', 'phone_number', 20), ('staff', 'email', 255),
    ('patients', 'first_name', 100), ('patients', 'last_name', 100), ('patients', 'gender', 10),
    ('patients', 'contact_number', 20), ('patients', 'email', 255),
    ('statuses', 'status_name', 50),
    ('diagnosis_types', 'diagnosis_code', 25), ('diagnosis_types', 'diagnosis_description', 2000),
    ('cases', 'diagnosis_code', 25),
    ('prescriptions', 'medication_name', 500), ('prescriptions', 'medication_dosage', 300)
) AS widths (table_name, column_name, width) USING (table_name, column_name)
WHERE length(value) > width
