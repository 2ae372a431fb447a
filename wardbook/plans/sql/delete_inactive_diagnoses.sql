-- uses: inactive_cases
SELECT *
FROM cases
ANTI JOIN inactive_cases USING (case_id)
