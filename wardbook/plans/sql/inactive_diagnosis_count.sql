-- uses: inactive_cases
SELECT count(*) AS bad_dx
FROM inactive_cases
