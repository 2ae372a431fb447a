-- uses: inactive_cases, repaired_bookings
SELECT
    1 AS step_no, 'inactive_booking' AS reason, 'cases' AS table_name, case_id AS row_id,
    NULL::DATE AS old_date, NULL::INT AS old_time, NULL::DATE AS new_date, NULL::INT AS new_time
FROM inactive_cases
UNION ALL
SELECT
    2, 'time_request', 'appointments', appointment_id,
    appointment_date, appointment_time, appointment_date, final_time
FROM repaired_bookings
WHERE final_time IS DISTINCT FROM appointment_time
UNION ALL
SELECT
    3, 'before_birth', 'appointments', appointment_id,
    appointment_date, final_time, born_date, final_time
FROM repaired_bookings
WHERE born_date <> appointment_date
UNION ALL
SELECT 4, 'weekend', 'appointments', appointment_id, born_date, final_time, final_date, final_time
FROM repaired_bookings
WHERE final_date <> born_date
