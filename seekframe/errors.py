"""Exceptions that callers can handle."""


class SeekframeError(Exception):
    """Base class for all seekframe exceptions."""


class SchemaError(SeekframeError, ValueError):
    """Columns or vectors do not match the declared schema."""


class NotFoundError(SeekframeError, LookupError):
    """A table, version or index does not exist."""


class AlreadyExistsError(SeekframeError):
    """A table or index already exists and cannot be replaced."""


class CommitConflictError(SeekframeError):
    """A concurrent writer committed first. Nothing was changed, so the call is safe to retry."""


class DuplicateKeyError(SeekframeError, ValueError):
    """The source of a strict merge contains duplicate keys, or a new row has a row id that is already in use."""


class ChangedFileError(SeekframeError):
    """A file has changed since it was registered with a table."""
