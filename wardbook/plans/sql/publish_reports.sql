-- uses: completed_by_clinic, monthly_volume_by_clinic, outcomes_by_clinic
-- uses: patient_volume_by_clinic, monthly_unique_patients, daily_volume_by_clinic, busiest_doctors
-- uses: patient_ages, age_distribution, gender_distribution, diagnosis_share
-- uses: diagnosis_share_by_clinic, multi_condition_patients, multi_condition_patients_with_age
SELECT 'completed_by_clinic' AS report_name, count(*) AS row_count FROM completed_by_clinic
UNION ALL SELECT 'monthly_volume_by_clinic', count(*) FROM monthly_volume_by_clinic
UNION ALL SELECT 'outcomes_by_clinic', count(*) FROM outcomes_by_clinic
UNION ALL SELECT 'patient_volume_by_clinic', count(*) FROM patient_volume_by_clinic
UNION ALL SELECT 'monthly_unique_patients', count(*) FROM monthly_unique_patients
UNION ALL SELECT 'daily_volume_by_clinic', count(*) FROM daily_volume_by_clinic
UNION ALL SELECT 'busiest_doctors', count(*) FROM busiest_doctors
UNION ALL SELECT 'patient_ages', count(*) FROM patient_ages
UNION ALL SELECT 'age_distribution', count(*) FROM age_distribution
UNION ALL SELECT 'gender_distribution', count(*) FROM gender_distribution
UNION ALL SELECT 'diagnosis_share', count(*) FROM diagnosis_share
UNION ALL SELECT 'diagnosis_share_by_clinic', count(*) FROM diagnosis_share_by_clinic
UNION ALL SELECT 'multi_condition_patients', count(*) FROM multi_condition_patients
UNION ALL SELECT 'multi_condition_patients_with_age', count(*)
FROM multi_condition_patients_with_age
