-- uses: labelled_bookings
WITH visits AS (
    SELECT
        *,
        row_number() OVER latest_first AS recency,
        appointment_date - lead(appointment_date) OVER latest_first AS gap
    FROM labelled_bookings
    LEFT JOIN staff ON staff_id = doctor_id
    WHERE status_name = 'Completed' AND appointment_date <= DATE '2025-10-12'
    WINDOW latest_first AS (
        PARTITION BY patient_id
        ORDER BY appointment_date DESC, appointment_time DESC NULLS LAST, appointment_id DESC
    )
)
SELECT
    patients.patient_id,
    count(recency) AS visit_count,
    count(*)
        FILTER (booked.status_name = 'No-Show' AND booked.appointment_date <= DATE '2025-10-12')
        AS no_show_count,
    count(DISTINCT clinic_id) AS clinic_count,
    max(visits.appointment_date) AS last_visit_date,
    max(visits.doctor_id) FILTER (recency = 1) AS last_doctor_id,
    max(gap::INT) FILTER (gap > 0) AS longest_gap_days,
    min(booked.appointment_date)
        FILTER (booked.is_active AND booked.appointment_date > DATE '2025-10-12')
        AS next_appointment_date
FROM patients
LEFT JOIN labelled_bookings AS booked USING (patient_id)
LEFT JOIN visits USING (appointment_id)
GROUP BY ALL
