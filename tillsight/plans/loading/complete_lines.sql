-- uses: cleaned_lines
SELECT * FROM cleaned_lines WHERE COLUMNS(*) IS NOT NULL
