"""Ingest CSV files from branch offices, whose header formats vary."""
