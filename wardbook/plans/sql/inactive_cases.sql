-- Every case whose booking was canceled or missed.
-- uses: labelled_bookings
SELECT case_id, appointment_id, status_name, diagnosis_code
FROM cases
JOIN labelled_bookings USING (appointment_id)
WHERE NOT is_active
