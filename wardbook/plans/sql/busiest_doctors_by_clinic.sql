-- uses: doctor_workloads
SELECT
    clinic_name,
    staff_id,
    appointments_count,
    dense_rank() OVER (clinic ORDER BY appointments_count DESC)::INT AS clinic_rank,
    ((200000 * appointments_count // sum(appointments_count) OVER clinic + 1) // 2 * 0.001)
        ::DECIMAL(10, 3) AS pct_within_clinic
FROM doctor_workloads
JOIN clinics USING (clinic_id)
WINDOW clinic AS (PARTITION BY clinic_name)
QUALIFY clinic_rank <= 5
