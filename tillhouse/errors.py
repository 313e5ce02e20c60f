"""Errors that callers are expected to handle."""


class DataError(Exception):
    """The input data is invalid, so retrying with the same input will fail again."""


class RejectedFileError(DataError):
    """A CSV file failed validation; the target table is left unchanged."""


class InvalidTimestampError(DataError):
    """An order with a status has an invalid purchase timestamp."""


class ConcurrentWriteError(Exception):
    """Another writer modified a layer while a transaction on it was open."""


class IncompleteExportError(Exception):
    """The row count in the target database does not match the number of rows exported."""
