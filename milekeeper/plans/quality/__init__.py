"""Data quality checks: rule violations, dropped rows, duplicates and control totals."""
