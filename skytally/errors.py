"""Exceptions that abort a job before incorrect data is published."""


class SkytallyError(Exception):
    """Base class of all errors that this library raises."""


class InvalidArgumentError(SkytallyError, ValueError):
    """A job received an invalid argument."""


class MissingTableError(SkytallyError):
    """A required input table does not exist."""


class SchemaMismatchError(SkytallyError):
    """A table's columns or types do not match the declared schema."""


class RowCountError(SkytallyError):
    """The number of rows written by a load does not match its input row count."""


class ConcurrentWriteError(SkytallyError):
    """Another job modified a table while this job was writing to it."""


class ReconciliationError(SkytallyError):
    """Ticket revenue does not reconcile with the mart's revenue."""


class ConvergenceError(SkytallyError):
    """An iterative fit did not converge within its tolerance."""
