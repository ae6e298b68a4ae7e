"""I/O for input tables, CSV files, published outputs, the catalog and scratch space."""
