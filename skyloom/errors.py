"""Exceptions that callers can handle."""


class SkyloomError(Exception):
    """Base class for all errors raised by this library."""


class InputError(SkyloomError):
    """An input table, column, model or setting is missing or invalid."""


class NotFittedError(SkyloomError):
    """A pipeline step was used before it was fitted."""


def require(condition: bool, message: str) -> None:
    """Raise an ``InputError`` with ``message`` unless ``condition`` holds."""
    if not condition:
        raise InputError(message)
