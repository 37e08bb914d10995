"""Exception types that callers can handle individually."""


class ClaimLakeError(Exception):
    """Base class for all errors raised explicitly by the library."""


class MissingDataError(ClaimLakeError):
    """A required table or batch is missing or incomplete."""


class MissingColumnError(MissingDataError):
    """A raw table is missing a column that would otherwise be read as all nulls."""

    def __init__(self, path: str, column: str):
        super().__init__(f"{path} lacks the column {column}")
        self.column = column


class ChangedBatchError(ClaimLakeError):
    """Raw rows were added to or removed from a batch that is already committed."""


class BatchExistsError(ClaimLakeError):
    """A write would overwrite a completed, write-once batch or table."""


class DuplicateKeyError(ClaimLakeError):
    """A key that must be unique has duplicates, so joining on it would fan out rows."""


class ReconciliationError(ClaimLakeError):
    """Two tables do not reconcile on row counts, amounts or IDs."""


class InsufficientRowsError(ClaimLakeError):
    """The requested sample size exceeds the population size."""


class ModelFitError(ClaimLakeError):
    """A model could not be fitted as specified."""


class StageError(ClaimLakeError):
    """A stage of a batch run failed, so downstream stages were not started."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage
