-- uses: clinic_bookings
WITH counted AS (
    SELECT
        ['month', 'clinic', NULL, 'network'][grouping(clinic_name, month_start) + 1] AS level,
        clinic_name,
        month_start,
        count(*) AS total,
        count(*) FILTER (status_name = 'Canceled') AS canceled,
        count(*) FILTER (status_name = 'No-Show') AS missed,
        count(*) FILTER (status_name = 'Completed') AS completed
    FROM clinic_bookings
    WHERE status_name IS NOT NULL AND appointment_date <= DATE '2025-10-12'
    GROUP BY ROLLUP (clinic_name, month_start)
    HAVING total > 0
)
SELECT
    level,
    clinic_name,
    month_start,
    total AS total_appointments,
    ((200000 * canceled // total + 1) // 2 * 0.001)::DECIMAL(10, 3) AS canceled_pct,
    ((200000 * missed // total + 1) // 2 * 0.001)::DECIMAL(10, 3) AS no_show_pct,
    ((200000 * completed // total + 1) // 2 * 0.001)::DECIMAL(10, 3) AS completed_pct
FROM counted
