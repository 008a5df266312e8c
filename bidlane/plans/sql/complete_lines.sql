-- uses: all_lines
SELECT * FROM all_lines WHERE COLUMNS(*) IS NOT NULL
