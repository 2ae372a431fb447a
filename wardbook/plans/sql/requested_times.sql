-- The time that each doctor and patient last asked for.
SELECT doctor_id, patient_id, new_time
FROM reschedule_requests
WHERE new_time IS NOT NULL
QUALIFY request_id = max(request_id) OVER (PARTITION BY doctor_id, patient_id)
