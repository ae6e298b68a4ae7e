"""Exceptions raised when data fails validation."""


class SchemaError(ValueError):
    """An input column is missing or has an invalid name or type."""


class IntegrityError(RuntimeError):
    """Rows violate an integrity constraint that must hold before publishing."""
