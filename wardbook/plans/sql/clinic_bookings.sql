-- The labelled bookings whose doctor and clinic are known.
-- uses: labelled_bookings
SELECT labelled_bookings.*, clinic_id, clinic_name
FROM labelled_bookings
JOIN staff ON staff_id = doctor_id
JOIN clinics USING (clinic_id)
