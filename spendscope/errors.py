"""Exceptions that callers can catch and handle."""


class SpendscopeError(Exception):
    """Base class for all spendscope exceptions."""


class ConfigurationError(SpendscopeError):
    """A required setting is missing or invalid."""


class MissingTableError(SpendscopeError):
    """A table does not exist, or the job that writes it has not finished."""


class SchemaError(SpendscopeError):
    """A table's columns or types do not match the declared schema."""


class ConcurrentWriteError(SpendscopeError):
    """Another job modified a table while this job was writing to it."""


class UnbalancedLedgerError(SpendscopeError):
    """A written ledger does not reconcile with its input."""


class TrainingDataError(SpendscopeError):
    """The data cannot be used to train a classifier."""


class ModelNotTrainedError(SpendscopeError):
    """A trained churn model is required, but none is available."""
