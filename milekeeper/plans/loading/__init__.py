"""Pipeline from raw CSV files to cleaned CSV, validated tables and reports."""
