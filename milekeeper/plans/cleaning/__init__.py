"""Transform a raw extract into clean, typed tables and a data quality audit."""
