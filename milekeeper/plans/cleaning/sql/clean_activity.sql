-- uses: round_measures, clean_members
SELECT * FROM round_measures SEMI JOIN clean_members USING (loyalty_number)
