-- uses: load_outcomes
SELECT
    table_name,
    count(outcome) AS rows_read,
    count(*) FILTER (outcome = 'loaded') AS rows_loaded,
    count(*) FILTER (outcome = 'null') AS rejected_null,
    count(*) FILTER (outcome = 'length') AS rejected_length,
    count(*) FILTER (outcome = 'domain') AS rejected_domain,
    count(*) FILTER (outcome = 'reference') AS rejected_reference,
    count(*) FILTER (outcome = 'duplicate') AS rejected_duplicate
FROM unnest([
    'clinics', 'staff', 'patients', 'statuses', 'appointments', 'diagnosis_types', 'cases'
]) AS core (table_name)
LEFT JOIN load_outcomes USING (table_name)
GROUP BY table_name
