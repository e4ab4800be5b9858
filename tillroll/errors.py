"""Exceptions raised for invalid input, each with its command-line exit code."""


class RunFailedError(Exception):
    """The run was rejected without modifying any table."""

    exit_code = 1


class InvalidArgumentError(RunFailedError, ValueError):
    """An argument, such as a date, is invalid."""

    exit_code = 2


class UnreadableFileError(RunFailedError):
    """A source file has a corrupt record or a malformed sale date. See the store's `unreadable_files` report."""


class DayRejectedError(RunFailedError):
    """A day's data has blocking validation errors. See the store's `blocking_faults` report."""
