"""Exceptions for user-actionable job failures."""


class TillguardError(Exception):
    """Base exception. The CLI prints these errors without a stack trace."""


class InputError(TillguardError):
    """An input is missing, lacks a required column or is otherwise invalid."""


class MissingLabelError(InputError):
    """The training data does not contain both fraudulent and legitimate payments."""


class LostRecordsError(InputError):
    """Unread offsets are missing from a topic, and the stream is configured to fail on data loss."""


class NoModelError(TillguardError):
    """No fully saved model exists at the given location."""


class StorageError(TillguardError):
    """A location cannot be written to safely."""
