-- uses: doctor_workloads
SELECT staff_id, first_name, last_name, specialization, appointments_count
FROM doctor_workloads
QUALIFY dense_rank() OVER (ORDER BY appointments_count DESC) <= 5
ORDER BY appointments_count DESC, last_name NULLS FIRST, first_name NULLS FIRST, staff_id
