"""Exceptions raised by the library."""


class ComebackError(ValueError):
    """Base error for invalid job inputs or settings. The message explains what to change."""


class SchemaError(ComebackError):
    """A required column is missing or has the wrong type."""


class TooFewRows(ComebackError):
    """A label has too few rows to stratify across the splits and folds."""


class ConvergenceError(ComebackError):
    """An optimiser failed to converge."""


class LimitExceededError(ComebackError):
    """A bounded structure, such as a schema or a vocabulary, exceeds its size limit."""
