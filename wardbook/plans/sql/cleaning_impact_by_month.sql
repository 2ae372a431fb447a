-- uses: clinic_bookings, repaired_bookings
WITH months AS (
    SELECT
        clinic_name,
        month_start AS stored_month,
        date_trunc('month', final_date)::DATE AS final_month
    FROM clinic_bookings
    JOIN repaired_bookings USING (appointment_id)
    WHERE is_active
)
SELECT
    clinic_name,
    month_start,
    count(*) FILTER (stored_month = month_start) AS count_before,
    count(*) FILTER (final_month <> month_start) AS moved_out,
    count(*) FILTER (stored_month <> month_start) AS moved_in,
    count(*) FILTER (final_month = month_start) AS count_after
FROM (SELECT *, unnest(list_distinct([stored_month, final_month])) AS month_start FROM months)
GROUP BY ALL
