-- uses: keyed_activity, drop_incomplete
SELECT * FROM keyed_activity SEMI JOIN drop_incomplete USING (loyalty_number)
