WITH valid AS (
    SELECT prescriptions.*, patient_id
    FROM prescriptions
    JOIN appointments USING (appointment_id)
    JOIN patients USING (patient_id)
    WHERE medication_name IS NOT NULL AND issue_date <= expiration_date
), covered AS (
    SELECT
        patient_id,
        medication_name,
        issue_date + days_on::INT AS covered_on,
        count(*) AS covering,
        count(*) FILTER (days_on = 0) AS issued
    FROM (SELECT *, unnest(range(expiration_date - issue_date + 1)) AS days_on FROM valid)
    GROUP BY ALL
), runs AS (
    SELECT *, covered_on - (row_number() OVER course)::INT AS run
    FROM covered
    WINDOW course AS (PARTITION BY patient_id, medication_name ORDER BY covered_on)
)
SELECT
    patient_id,
    medication_name,
    min(covered_on) AS start_date,
    max(covered_on) AS end_date,
    sum(issued)::BIGINT AS prescription_count,
    (count(*) FILTER (covering > 1))::INT AS overlap_days,
    (start_date - lag(end_date) OVER course - 1)::INT AS gap_days
FROM runs
GROUP BY patient_id, medication_name, run
WINDOW course AS (PARTITION BY patient_id, medication_name ORDER BY run)
