"""Errors that callers are expected to handle."""

from collections.abc import Mapping


class FindlingError(Exception):
    """Base class for all Findling errors."""


class NotPublishedError(FindlingError):
    """The requested table, index or version does not exist."""


class WriteConflictError(FindlingError):
    """A concurrent writer committed first."""


class EncoderMismatchError(FindlingError):
    """An index was used with an encoder other than the one that built it."""


class MissingModelError(FindlingError):
    """A model's files or weights cannot be found."""


class DuplicateIdError(FindlingError):
    """A load contains duplicate IDs with no ordering to determine which row to keep."""


class InvalidRecordsError(FindlingError):
    """A load was rejected because some of its records cannot be indexed."""

    def __init__(self, n_offered: int, reasons: Mapping[str, int]):
        self.n_offered = n_offered
        self.reasons = dict(reasons)
        self.n_invalid = sum(reasons.values())
        details = ", ".join(f"{reason}: {count}" for reason, count in reasons.items())
        super().__init__(
            f"{self.n_invalid} of {n_offered} records are invalid ({details})"
        )


class DownloadError(FindlingError):
    """A source download failed or was incomplete."""


class TooFewRecordsError(FindlingError):
    """A refresh was rejected because the new index would have too few records."""


class NotSettledError(FindlingError):
    """Training did not converge within the maximum number of iterations."""
