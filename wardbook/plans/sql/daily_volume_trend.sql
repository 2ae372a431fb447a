-- Each booking is looked at from its own day and from the seven days after it.
-- uses: clinic_bookings
WITH days AS (
    SELECT DISTINCT clinic_name, DATE '2025-01-01' + unnest(range(365))::INT AS day FROM clinics
), seen AS (
    SELECT clinic_name, appointment_date + days_ago AS day, days_ago
    FROM (SELECT *, unnest(range(8))::INT AS days_ago FROM clinic_bookings WHERE is_active)
)
SELECT
    clinic_name,
    day AS appointment_date,
    count(*) FILTER (days_ago = 0) AS total_appointments,
    count(*) FILTER (days_ago < 7) / 7 AS avg_7_days,
    total_appointments - count(*) FILTER (days_ago = 7) AS change_from_last_week
FROM days
LEFT JOIN seen USING (clinic_name, day)
GROUP BY clinic_name, day
