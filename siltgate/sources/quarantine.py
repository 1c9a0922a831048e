"""Quarantine table that stores each batch's error records exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from siltgate import schemas
from siltgate.batches import Batch
from siltgate.operators.landing import batch_label
from siltgate.sources.tables import State, VersionedTable

# The files also store each record's batch folder, which is null for records without a batch.
_STORED_SCHEMA = f"{schemas.QUARANTINE}, folder string"

# "parts" holds the records that belong to no batch. Each entry in "batches" is a tuple of
# (batch, part, manifest that sent the batch). The part is None if the batch has no records.
_EMPTY_STATE: State = {"parts": [], "batches": []}


class QuarantineTable(VersionedTable):
    """Versioned table of error records with lineage."""

    def adopt(self, path: str) -> None:
        """Create the table over existing Parquet files without copying or modifying them."""
        with self.draft(_EMPTY_STATE) as staged:
            staged.commit(parts=[self.outside_part(path)])

    def read(self, with_folder: bool = False) -> DataFrame:
        """Return all records, or an empty DataFrame if the table does not exist."""
        state = self._state()
        batch_parts = (part for _, part, _ in state["batches"] if part)
        records = self.scan([*state["parts"], *batch_parts], _STORED_SCHEMA)
        return records if with_folder else records.drop("folder")

    def totals(self) -> DataFrame:
        """Return a single row with ``total_errors`` and ``distinct_rules``."""
        return self.read().agg(
            count("*").alias("total_errors"),
            count_distinct("rule_name").alias("distinct_rules"),
        )

    def batches(self) -> dict[Batch, int | None]:
        """Map each stored batch to the manifest that sent it, or None if there is none."""
        return {
            Batch(*batch): manifest for batch, _, manifest in self._state()["batches"]
        }

    def append(self, records: DataFrame) -> None:
        """Append records that do not belong to a batch."""
        with self.draft(self._state()) as staged:
            staged.commit(parts=[*staged.previous["parts"], staged.write(records)])

    def put(self, records: DataFrame, batches: Mapping[Batch, int | None]) -> None:
        """Write the records of ``batches``, overwriting any already stored for those batches.

        Records are partitioned by batch, so other batches are neither read nor rewritten.
        """
        with self.draft(self._state()) as staged:
            parts = staged.write_apart(records, batch_label())
            entries = [
                e for e in staged.previous["batches"] if Batch(*e[0]) not in batches
            ]
            entries += [
                (b, parts.get(b.label), manifest) for b, manifest in batches.items()
            ]
            staged.commit(batches=entries)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite all records with the result of ``transform``. Batches stay registered."""
        with self.draft(self._state()) as staged:
            label = coalesce(batch_label(), lit("none"))
            parts = staged.write_apart(transform(self.read(with_folder=True)), label)
            entries = [
                (b, parts.pop(b.label, None), manifest)
                for b, manifest in self.batches().items()
            ]
            staged.commit(parts=list(parts.values()), batches=entries)

    def _state(self) -> State:
        return _EMPTY_STATE | self.state()
