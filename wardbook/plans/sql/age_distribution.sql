-- uses: patient_ages
SELECT
    sum((band = 1)::INT)::BIGINT AS patients_0_to_17,
    sum((band = 2)::INT)::BIGINT AS patients_18_to_24,
    sum((band = 3)::INT)::BIGINT AS patients_25_to_34,
    sum((band = 4)::INT)::BIGINT AS patients_35_to_44,
    sum((band = 5)::INT)::BIGINT AS patients_45_to_54,
    sum((band = 6)::INT)::BIGINT AS patients_55_to_64,
    sum((band = 7)::INT)::BIGINT AS patients_65_to_74,
    sum((band = 8)::INT)::BIGINT AS patients_75_to_84,
    sum((band = 9)::INT)::BIGINT AS patients_over_85
FROM (
    SELECT len([low FOR low IN [0, 18, 25, 35, 45, 55, 65, 75, 85] IF low <= age]) AS band
    FROM patient_ages
)
