-- uses: duplicate_patient_groups
WITH members AS (
    SELECT
        *,
        if(date_of_birth <= DATE '2025-10-12', nullif(date_of_birth, DATE '1900-01-01'), NULL) AS born
    FROM patients
    JOIN duplicate_patient_groups USING (patient_id)
), extremes AS (
    SELECT
        master_patient_id,
        min(born) AS earliest,
        max(born) AS latest,
        count(DISTINCT nullif(lower(rtrim(first_name, ' ')), '')) AS first_names
    FROM members
    GROUP BY ALL
), several_people AS (
    SELECT master_patient_id
    FROM extremes
    WHERE earliest <> latest AND (first_names > 1 OR (
        latest - earliest > 31
        AND levenshtein(earliest::VARCHAR, latest::VARCHAR) > 2
        AND strftime(earliest, '%Y%m%d') <> strftime(latest, '%Y%d%m')
    ))
)
SELECT
    min(patient_id) AS patient_id,
    coalesce(arg_max(first_name, patient_id) FILTER (trim(first_name, ' ') <> ''), max(first_name))
        AS first_name,
    coalesce(arg_max(last_name, patient_id) FILTER (trim(last_name, ' ') <> ''), max(last_name))
        AS last_name,
    coalesce(arg_max(born, patient_id) FILTER (born IS NOT NULL), max(date_of_birth))
        AS date_of_birth,
    coalesce(
        arg_max(gender, patient_id)
            FILTER (lower(rtrim(gender, ' ')) IN ('male', 'female', 'other')),
        max(gender)
    ) AS gender,
    coalesce(
        arg_max(contact_number, patient_id)
            FILTER (len(regexp_extract_all(contact_number, '[0-9]')) >= 7),
        max(contact_number)
    ) AS contact_number,
    coalesce(arg_max(email, patient_id) FILTER (contains(email, '@')), max(email)) AS email,
    count(*) AS registrations
FROM members
GROUP BY if(master_patient_id IN (FROM several_people), members.patient_id, master_patient_id)
