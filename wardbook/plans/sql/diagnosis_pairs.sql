-- uses: patient_codes
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS holders FROM patient_codes
)
SELECT
    a.code AS code_a,
    b.code AS code_b,
    count(*) AS patients_both,
    a.holders AS patients_a,
    b.holders AS patients_b,
    count(*) * (SELECT count(DISTINCT patient_id) FROM held) / (a.holders * b.holders) AS lift
FROM held AS a
JOIN held AS b USING (patient_id)
WHERE a.code < b.code
GROUP BY a.code, b.code, a.holders, b.holders
