-- uses: labelled_bookings
SELECT
    appointment_id,
    patient_id,
    doctor_id,
    appointment_date,
    appointment_time,
    month_start,
    specialization,
    staff.clinic_id,
    clinic_name,
    status_name,
    CASE lower(rtrim(gender, ' '))
        WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' WHEN 'other' THEN 'Other'
    END AS gender,
    CASE WHEN appointment_date >= date_of_birth THEN
        (strftime(appointment_date, '%Y%m%d')::INT - strftime(date_of_birth, '%Y%m%d')::INT) // 10000
    END AS patient_age,
    coalesce(len(codes), 0) AS diagnosis_count,
    array_to_string(codes, '; ') AS diagnosis_codes,
    coalesce(prescribed, 0) AS prescription_count
FROM labelled_bookings
LEFT JOIN patients USING (patient_id)
LEFT JOIN staff ON staff_id = doctor_id
LEFT JOIN clinics ON clinics.clinic_id = staff.clinic_id
LEFT JOIN (
    SELECT appointment_id, list_sort(list(DISTINCT known.diagnosis_code)) AS codes
    FROM cases
    JOIN diagnosis_types AS known ON known.diagnosis_code = upper(rtrim(cases.diagnosis_code, ' '))
    GROUP BY ALL
) USING (appointment_id)
LEFT JOIN (
    SELECT appointment_id, count(*) AS prescribed FROM prescriptions GROUP BY ALL
) USING (appointment_id)
