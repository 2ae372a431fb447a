-- uses: clinic_bookings
WITH visits AS (
    SELECT
        clinic_name,
        patient_id,
        month_start,
        min(month_start) OVER (PARTITION BY clinic_name, patient_id) AS cohort_month
    FROM clinic_bookings SEMI JOIN patients USING (patient_id)
    WHERE status_name = 'Completed' AND appointment_date <= DATE '2025-10-11'
), months AS (
    SELECT *, unnest(range(date_diff('month', cohort_month, DATE '2025-10-01') + 1))::INT AS months_since
    FROM visits
)
SELECT
    clinic_name,
    cohort_month,
    months_since,
    count(DISTINCT patient_id) AS cohort_size,
    count(DISTINCT patient_id) FILTER (date_diff('month', cohort_month, month_start) = months_since)
        AS patients_seen,
    ((200000 * patients_seen // cohort_size + 1) // 2 * 0.001)::DECIMAL(10, 3) AS retention_pct
FROM months
GROUP BY clinic_name, cohort_month, months_since
