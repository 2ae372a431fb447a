SELECT *, date_trunc('month', appointment_date)::DATE AS month_start
FROM appointments
