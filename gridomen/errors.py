"""Exceptions for invalid settings and inputs."""

from collections.abc import Iterable


class SettingsError(ValueError):
    """A setting is unknown or has an invalid value."""


class InputError(ValueError):
    """An input is missing or does not match the expected schema or format."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], description: str
) -> None:
    """Raise ``InputError`` listing any ``required`` columns missing from ``columns``."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise InputError(f"{description} lacks the column(s): {', '.join(missing)}")
