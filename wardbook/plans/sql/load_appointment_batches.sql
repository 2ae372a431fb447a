-- uses: parsed_booking_lines
SELECT
    (SELECT coalesce(max(appointment_id), 9999) FROM appointments)
        + row_number() OVER (ORDER BY batch_id, line_no) AS appointment_id,
    patient_id,
    doctor_id,
    day AS appointment_date,
    seconds AS appointment_time,
    status_id,
    batch_id,
    line_no
FROM parsed_booking_lines
WHERE batch_id NOT IN (SELECT batch_id FROM parsed_booking_lines WHERE fault IS NOT NULL)
