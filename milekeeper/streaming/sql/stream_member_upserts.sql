-- uses: repaired_members
SELECT * FROM repaired_members
