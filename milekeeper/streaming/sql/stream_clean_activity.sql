-- uses: clean_activity
SELECT * FROM clean_activity
