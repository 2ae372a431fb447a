WITH RECURSIVE folded AS (
    SELECT
        patient_id,
        date_of_birth,
        nullif(lower(rtrim(first_name, ' ')), '') AS given,
        nullif(lower(rtrim(last_name, ' ')), '') AS surname,
        nullif(lower(rtrim(email, ' ')), '') AS mailbox
    FROM patients
), links (patient_id, other_id) AS (
    SELECT a.patient_id, b.patient_id FROM folded AS a JOIN folded AS b USING (mailbox)
    UNION
    SELECT a.patient_id, b.patient_id
    FROM folded AS a JOIN folded AS b USING (given, surname, date_of_birth)
), reachable (origin, patient_id) AS (
    SELECT patient_id, patient_id FROM patients
    UNION
    SELECT origin, other_id FROM reachable JOIN links USING (patient_id)
)
SELECT patient_id, min(origin) AS master_patient_id, count(*) AS group_size
FROM reachable
GROUP BY ALL
