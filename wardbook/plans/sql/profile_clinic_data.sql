WITH stacked AS (
    UNPIVOT (
        SELECT 'clinics' AS table_name, COLUMNS(*)::VARCHAR FROM clinics
        UNION ALL BY NAME SELECT 'staff' AS table_name, COLUMNS(*)::VARCHAR FROM staff
        UNION ALL BY NAME SELECT 'patients' AS table_name, COLUMNS(*)::VARCHAR FROM patients
        UNION ALL BY NAME SELECT 'statuses' AS table_name, COLUMNS(*)::VARCHAR FROM statuses
        UNION ALL BY NAME SELECT 'appointments' AS table_name, COLUMNS(*)::VARCHAR FROM appointments
        UNION ALL BY NAME SELECT 'cases' AS table_name, COLUMNS(*)::VARCHAR FROM cases
        UNION ALL BY NAME
        SELECT 'diagnosis_types' AS table_name, COLUMNS(*)::VARCHAR FROM diagnosis_types
        UNION ALL BY NAME
        SELECT 'prescriptions' AS table_name, COLUMNS(*)::VARCHAR FROM prescriptions
    ) ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE shown
), sizes(table_name, row_count) AS (
    SELECT 'clinics', count(*) FROM clinics
    UNION ALL SELECT 'staff', count(*) FROM staff
    UNION ALL SELECT 'patients', count(*) FROM patients
    UNION ALL SELECT 'statuses', count(*) FROM statuses
    UNION ALL SELECT 'appointments', count(*) FROM appointments
    UNION ALL SELECT 'cases', count(*) FROM cases
    UNION ALL SELECT 'diagnosis_types', count(*) FROM diagnosis_types
    UNION ALL SELECT 'prescriptions', count(*) FROM prescriptions
), counted AS (
    SELECT
        table_name,
        column_name,
        row_count,
        shown,
        CASE WHEN data_type IN ('INTEGER', 'BIGINT') THEN shown::BIGINT END AS number,
        count(shown) AS n
    FROM sizes
    JOIN information_schema.columns USING (table_name)
    LEFT JOIN stacked USING (table_name, column_name)
    GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    row_count,
    (row_count - sum(n))::BIGINT AS null_count,
    sum(if(trim(shown, ' ') = '', n, 0))::BIGINT AS blank_count,
    count(shown) AS distinct_count,
    first(shown ORDER BY number, shown) AS min_value,
    last(shown ORDER BY number, shown) AS max_value,
    first(shown ORDER BY n DESC, number, shown) AS top_value,
    max(n) AS top_count
FROM counted
GROUP BY table_name, column_name, row_count
