-- uses: counted_prints
SELECT * EXCLUDE (copies)
FROM counted_prints
