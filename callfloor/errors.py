"""Exceptions and job exit codes."""

from enum import IntEnum


class InputError(ValueError):
    """An input file, lookup table or setting is invalid."""


class ConcurrentWriteError(RuntimeError):
    """Another run committed to the same table first. This write was not committed and must be retried."""


class ExitCode(IntEnum):
    """Job exit code. A multi-file run exits with the highest code of any file."""

    OK = 0
    TOTALS_MISMATCH = 1
    BAD_INPUT = 2
