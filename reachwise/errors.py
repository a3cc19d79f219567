"""Exceptions that callers are expected to handle, and parameter validation helpers."""


class InputError(ValueError):
    """Raised when a job receives an invalid parameter or invalid input data."""


class BadLineError(InputError):
    """Raised when a line cannot be parsed in strict mode."""

    def __init__(self, file_name: str, reason: str, line: str):
        super().__init__(f"{reason} in {file_name}: {line!r}")


def require_at_least(minimum: float, **parameters: float) -> None:
    """Raise :class:`InputError` unless every named parameter is at least ``minimum``."""
    for name, value in parameters.items():
        if not value >= minimum:
            raise InputError(f"{name} must be at least {minimum}, got {value}")
