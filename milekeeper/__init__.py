"""Spark jobs that clean, load, maintain and analyse the data of a flight rewards programme."""
