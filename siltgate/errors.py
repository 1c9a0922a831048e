"""Exceptions for expected job failures."""

from siltgate.batches import Batch, BatchCounts


class SiltgateError(Exception):
    """Base class for errors that abort a job. Data written before the error remains consistent."""


class ConcurrentWriteError(SiltgateError):
    """Another job committed to the table first."""


class InputRejectedError(SiltgateError):
    """A job rejected its input. Retries fail the same way until the input changes."""


class BatchNotFoundError(InputRejectedError):
    """No batch folder was found."""


class IncompleteBatchError(InputRejectedError):
    """A batch is still being written or copied."""


class TableNotFoundError(InputRejectedError):
    """A required table has not been created."""


class QualityGateError(InputRejectedError):
    """A batch exceeds the invalid row threshold. Errors are quarantined and nothing is loaded."""

    def __init__(self, batch: Batch, counts: BatchCounts, threshold: float):
        super().__init__(
            f"Batch {batch} was not loaded: {counts}, threshold {threshold:.2%}"
        )
        self.batch = batch
        self.counts = counts


class DuplicateKeysError(InputRejectedError):
    """A batch contains duplicate keys, which makes the merge ambiguous."""

    def __init__(self, batch: Batch):
        super().__init__(f"Batch {batch} was not merged: it holds a key more than once")
        self.batch = batch


class SchemaMismatchError(InputRejectedError):
    """The data to merge or adopt is missing columns required by the target table."""


class StaleCheckpointError(InputRejectedError):
    """The checkpoint belongs to a different source or stream than the one being run."""
