SELECT patient_id, appointment_date, appointment_time, count(*) AS duplicate_count
FROM appointments
GROUP BY ALL
HAVING duplicate_count > 1
ORDER BY ALL NULLS FIRST
