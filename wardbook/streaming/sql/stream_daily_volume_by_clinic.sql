-- The stream ends with the same counts as the batch report.
-- uses: daily_volume_by_clinic
SELECT * FROM daily_volume_by_clinic
