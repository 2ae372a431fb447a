-- Each booking line once, with its date and time parsed and its first broken constraint.
SELECT
    * EXCLUDE (appointment_date, appointment_time),
    if(
        appointment_date SIMILAR TO '\d{4}-\d\d-\d\d' AND appointment_date >= '0001',
        TRY_CAST(appointment_date AS DATE),
        NULL
    ) AS day,
    if(
        appointment_time SIMILAR TO '([01]\d|2[0-3])(:[0-5]\d){1,2}',
        epoch(TRY_CAST(appointment_time AS TIME))::INT,
        NULL
    ) AS seconds,
    CASE
        WHEN appointment_date || appointment_time || patient_id || doctor_id || status_id IS NULL
            THEN 'missing_value'
        WHEN day IS NULL THEN 'bad_date'
        WHEN seconds IS NULL THEN 'bad_time'
        WHEN patient_id NOT IN (SELECT patient_id FROM patients) THEN 'unknown_patient'
        WHEN doctor_id NOT IN (SELECT staff_id FROM staff) THEN 'unknown_doctor'
        WHEN status_id NOT IN (SELECT status_id FROM statuses) THEN 'unknown_status'
    END AS fault
FROM (SELECT DISTINCT * FROM appointment_batches)
