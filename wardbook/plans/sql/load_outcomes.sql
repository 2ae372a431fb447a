-- What the load does with each row of the seven core tables.
-- uses: recode_values
WITH clinic_faults AS (
    SELECT clinic_id AS id, phone_number AS unique_value, CASE
        WHEN clinic_name || street_address || city || zip_code || phone_number IS NULL THEN 'null'
        WHEN length(clinic_name) > 100 OR length(street_address) > 255 OR length(city) > 50
            OR length(zip_code) > 10 OR length(phone_number) > 20 THEN 'length'
    END AS fault
    FROM clinics
), clinic_outcomes AS (
    SELECT id, coalesce(fault, if(id = min(id) OVER rivals, 'loaded', 'duplicate')) AS outcome
    FROM clinic_faults
    WINDOW rivals AS (PARTITION BY fault, lower(rtrim(unique_value, ' ')))
), staff_faults AS (
    SELECT staff_id AS id, email AS unique_value, CASE
        WHEN first_name || last_name || specialization || phone_number || email || clinic_id IS NULL
            THEN 'null'
        WHEN length(first_name) > 50 OR length(last_name) > 50 OR length(specialization) > 100
            OR length(phone_number) > 20 OR length(email) > 255 THEN 'length'
        WHEN clinic_id NOT IN (SELECT id FROM clinic_outcomes WHERE outcome = 'loaded')
            THEN 'reference'
    END AS fault
    FROM staff
), patient_faults AS (
    SELECT patient_id AS id, email AS unique_value, CASE
        WHEN first_name || last_name || date_of_birth || gender || contact_number || email IS NULL
            THEN 'null'
        WHEN length(first_name) > 100 OR length(last_name) > 100
            OR length(contact_number) > 20 OR length(email) > 255 THEN 'length'
        WHEN lower(rtrim(gender, ' ')) NOT IN ('male', 'female', 'other')
            THEN if(length(gender) > 10, 'length', 'domain')
    END AS fault
    FROM patients
), parent_outcomes AS (
    SELECT
        table_name,
        id,
        coalesce(fault, if(id = min(id) OVER rivals, 'loaded', 'duplicate')) AS outcome
    FROM (
        SELECT 'staff' AS table_name, * FROM staff_faults
        UNION ALL
        SELECT 'patients', * FROM patient_faults
        UNION ALL
        SELECT 'statuses', status_id, status_name, if(length(status_name) > 50, 'length', NULL)
        FROM recode_values
    )
    WINDOW rivals AS (PARTITION BY table_name, fault, lower(rtrim(unique_value, ' ')))
), parents AS (
    SELECT table_name, id FROM parent_outcomes WHERE outcome = 'loaded'
), booking_outcomes AS (
    SELECT appointment_id AS id, CASE
        WHEN patient_id IS NULL OR doctor_id IS NULL OR status_id IS NULL
            OR appointment_date IS NULL OR appointment_time IS NULL THEN 'null'
        WHEN patient_id IN (SELECT id FROM parents WHERE table_name = 'patients')
            AND doctor_id IN (SELECT id FROM parents WHERE table_name = 'staff')
            AND status_id IN (SELECT id FROM parents WHERE table_name = 'statuses') THEN 'loaded'
        ELSE 'reference'
    END AS outcome
    FROM appointments
), code_outcomes AS (
    SELECT diagnosis_code AS id, CASE
        WHEN diagnosis_description IS NULL THEN 'null'
        WHEN length(diagnosis_code) > 25 OR length(diagnosis_description) > 2000 THEN 'length'
        ELSE 'loaded'
    END AS outcome
    FROM diagnosis_types
), case_outcomes AS (
    SELECT case_id AS id, CASE
        WHEN code IS NULL OR appointment_id IS NULL THEN 'null'
        WHEN length(code) > 25 THEN 'length'
        WHEN code IN (SELECT id FROM code_outcomes WHERE outcome = 'loaded')
            AND appointment_id IN (SELECT id FROM booking_outcomes WHERE outcome = 'loaded')
            THEN 'loaded'
        ELSE 'reference'
    END AS outcome
    FROM (SELECT *, upper(rtrim(diagnosis_code, ' ')) AS code FROM cases)
)
SELECT table_name, id::TEXT AS row_key, outcome FROM parent_outcomes
UNION ALL SELECT 'clinics', id::TEXT, outcome FROM clinic_outcomes
UNION ALL SELECT 'appointments', id::TEXT, outcome FROM booking_outcomes
UNION ALL SELECT 'diagnosis_types', id, outcome FROM code_outcomes
UNION ALL SELECT 'cases', id::TEXT, outcome FROM case_outcomes
