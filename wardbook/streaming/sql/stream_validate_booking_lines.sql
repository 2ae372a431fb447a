-- uses: parsed_booking_lines
SELECT
    batch_id,
    line_no,
    day AS appointment_date,
    seconds AS appointment_time,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN day < date_of_birth THEN 'before_birth'
        WHEN seconds NOT BETWEEN 28800 AND 61200 THEN 'after_hours'
        WHEN isodow(day) > 5 THEN 'weekend'
        ELSE 'ok'
    END AS verdict
FROM parsed_booking_lines
LEFT JOIN patients USING (patient_id)
