-- uses: owned_lines
SELECT * FROM owned_lines WHERE reason IS NULL AND kind NOT IN ('unknown', 'skipped')
