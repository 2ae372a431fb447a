-- uses: labelled_bookings
SELECT prescription_id, appointment_id, issue_date, appointment_date, problem
FROM (
    SELECT
        *,
        NOT is_active AS inactive_booking,
        issue_date < appointment_date AS issued_before_visit,
        is_active IS NOT FALSE AND has_case IS NULL AS no_diagnosis
    FROM prescriptions
    JOIN labelled_bookings USING (appointment_id)
    LEFT JOIN (SELECT DISTINCT appointment_id, true AS has_case FROM cases) USING (appointment_id)
)
UNPIVOT (applies FOR problem IN (inactive_booking, issued_before_visit, no_diagnosis))
WHERE applies
