"""Exceptions that callers can catch and handle."""


class HemlineError(Exception):
    """Base class for all errors explicitly raised by this library."""


class MissingSourceError(HemlineError, FileNotFoundError):
    """An input table does not exist."""


class MissingColumnError(HemlineError, ValueError):
    """An input table is missing a required column."""


class InvalidInputError(HemlineError, ValueError):
    """An input has the required columns, but its data is invalid for the job."""


class UnsafeLocationError(HemlineError):
    """A write would overwrite unrelated files or target a folder that is not shared across executors."""
