"""User-facing exceptions for expected job failures, as opposed to bugs."""


class StreetmillError(Exception):
    """Base class for job failures caused by input data or configuration."""


class MalformedExtractError(StreetmillError):
    """Raised when an XML file is truncated or malformed."""


class InvalidElementError(StreetmillError):
    """Raised when validation is enabled and an element violates the schema."""


class LoadError(StreetmillError):
    """Raised when the CSV input is missing a table or column, or violates a key constraint."""


class ConcurrentWriteError(StreetmillError):
    """Raised when another run published to the same output first."""


class FeedError(StreetmillError):
    """Raised when a change file is missing from the sequence or cannot be read."""


class PatchError(StreetmillError):
    """Raised when a patch is applied to tables that do not match its base snapshot."""
