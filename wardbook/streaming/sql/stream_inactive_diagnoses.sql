-- uses: inactive_cases
SELECT * FROM inactive_cases
