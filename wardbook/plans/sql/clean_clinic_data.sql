-- uses: repaired_bookings, delete_inactive_diagnoses
SELECT
    appointment_id,
    patient_id,
    doctor_id,
    final_date AS appointment_date,
    final_time AS appointment_time,
    status_id,
    date_trunc('month', final_date)::DATE AS month_start,
    count(case_id) AS case_count
FROM repaired_bookings
LEFT JOIN delete_inactive_diagnoses USING (appointment_id)
GROUP BY ALL
