"""Parquet folders named by batch time: ``<root>/<load type>/<yyyyMMddHHmmss>/``."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, octet_length, substring

from siltgate.batches import BATCH_COLUMNS, LOAD_TYPES, Batch
from siltgate.errors import (
    IncompleteBatchError,
    SchemaMismatchError,
    BatchNotFoundError,
)
from siltgate.functions.literals import to_struct_type, create_empty_df
from siltgate.functions.times import BATCH_NAME_LENGTH, is_batch_name
from siltgate.operators.landing import batch_label, filter_batch_folders, is_in_batches
from siltgate.sources.feed import read_file_stream
from siltgate.sources.location import Location

# Load types other than full and partial are stored under this prefix plus their hex-encoded name.
_OTHER_AREA = "other-"

_SAFE_NAME = r"\A[A-Za-z0-9_][A-Za-z0-9_.-]{0,63}\z"


class BatchFolders:
    """The landing, clean or quarantine folders of a site.

    Input and output DataFrames identify each row's batch by ``load_type`` and ``folder``. These
    columns are not stored in the files, unless ``schema`` declares its own ``load_type``.

    Args:
        root: Base directory, with one subdirectory per load type.
        schema: File schema, or None to infer it from the files.
        load_type_paths: Directory overrides for individual load types.
    """

    def __init__(
        self,
        root: Location,
        schema: str | None,
        load_type_paths: Mapping[str, str] | None = None,
    ):
        self.root = root
        self.schema = schema
        self._areas = {
            load_type: Location(root.spark, path)
            for load_type, path in (load_type_paths or {}).items()
        }

    def location(self, batch: Batch) -> Location:
        """Return the location of a batch's folder, whether or not it exists."""
        return self._area(batch.load_type) / batch.folder

    def batches(self, load_type: str | None = None) -> list[Batch]:
        """List the batches of one or all load types in load order, ignoring non-batch folders."""
        load_types = self._load_types() if load_type is None else [load_type]
        return sorted(
            Batch(name, batch_type)
            for batch_type in load_types
            for name in self._area(batch_type).names()
            if is_batch_name(name)
        )

    def find(self, load_type: str, name: str = "") -> Batch:
        """Return the named batch of a load type, or the latest if the name is blank."""
        name = name.strip()
        matches = [
            batch for batch in self.batches(load_type) if name in ("", batch.folder)
        ]
        if not matches:
            raise BatchNotFoundError(
                f"No batch {name or 'folder'} in {self._area(load_type)}"
            )
        return matches[-1]

    def require_written(self, batches: Iterable[Batch]) -> None:
        """Raise if a batch folder has no data yet or a Spark job is still writing to it.

        It would otherwise be read as an empty batch, and an empty full batch truncates the table.
        """
        for batch in batches:
            folder = self.location(batch)
            if (folder / "_temporary").exists() or not folder.contents()["bytes"]:
                raise IncompleteBatchError(
                    f"{folder} is still being written, or was abandoned"
                )

    def series(self, batches: Sequence[Batch]) -> list[Sequence[Batch]]:
        """Group batches by schema: one group if a schema is declared, otherwise one per batch."""
        return [batches] if batches and self.schema else [[batch] for batch in batches]

    def read(self, batches: Collection[Batch] | None = None) -> DataFrame:
        """Read the given batches, or all by default, with one scan per load type."""
        batches = self.batches() if batches is None else batches
        if not batches:
            if self.schema is None:
                raise BatchNotFoundError(
                    f"No batch folder in {self.root} to take a schema from"
                )
            null_batch_columns = dict.fromkeys(BATCH_COLUMNS, lit(None).cast("string"))
            return create_empty_df(self.root.spark, self.schema).withColumns(
                null_batch_columns
            )
        dfs = (
            self._read_area(
                [batch for batch in batches if batch.load_type == load_type]
            )
            for load_type in sorted({batch.load_type for batch in batches})
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )

    def undeclared_columns(self, batch: Batch) -> list[str]:
        """Return the columns in a batch's files that are not in the declared schema."""
        if self.schema is None:
            return []
        file_columns = self.root.spark.read.parquet(self.location(batch).uri).columns
        return [
            name
            for name in file_columns
            if name not in to_struct_type(self.schema).names
        ]

    def read_latest(self, load_type: str) -> DataFrame:
        """Read the latest batch of a load type."""
        return self.read([self.find(load_type)])

    def stream(self) -> DataFrame:
        """Stream full and partial batches as they arrive. Requires a declared schema."""
        streams = (
            read_file_stream(
                self._area(load_type) / ("[0-9]" * BATCH_NAME_LENGTH), self.schema
            ).withColumns({"load_type": lit(load_type), "folder": _input_file_folder()})
            for load_type in LOAD_TYPES
        )
        return filter_batch_folders(reduce(DataFrame.unionByName, streams))

    def write(
        self, df: DataFrame, batches: Collection[Batch] | None = None
    ) -> list[Batch]:
        """Write one folder per batch in a single job and return the batches written.

        Only those folders are overwritten. Without ``batches``, every folder that has rows is
        written, including non-batch folders with a path-safe name. Otherwise exactly the given
        batches are written, even if empty. New folders are staged and renamed once complete.
        """
        if batches is not None and not batches:
            return []
        # Renames cannot cross file systems, and a load type's directory may be on a separate one.
        load_types = {batch.load_type for batch in batches or ()}
        staging_root = self._area(*load_types) if len(load_types) == 1 else self.root
        with staging_root.staging() as staging_dir:
            staged = self._stage(df, batches, staging_dir)
            for load_type in {batch.load_type for batch in staged}:
                self._area(load_type).make_folder()
            for batch, source in staged.items():
                self._publish(source, self.location(batch))
        return sorted(batch for batch in staged if is_batch_name(batch.folder))

    def take_over(self, source: Location, batch: Batch) -> None:
        """Move a completed folder to the batch's location, which must not exist yet."""
        self._area(batch.load_type).make_folder()
        source.move_to(self.location(batch))

    def _stage(
        self, df: DataFrame, batches: Collection[Batch] | None, staging_dir: Location
    ) -> dict[Batch, Location]:
        """Write the rows to a hidden staging directory and return each batch's location."""
        declared_columns = to_struct_type(self.schema).names if self.schema else []
        output_columns = [
            name
            for name in df.columns
            if name not in BATCH_COLUMNS or name in declared_columns
        ]
        if batches is None:
            return _write_partitioned(
                df.filter(col("folder").rlike(_SAFE_NAME)), output_columns, staging_dir
            )

        selected_df = df.filter(is_in_batches(batches))
        if len(batches) == 1:
            selected_df.select(*output_columns).write.parquet(staging_dir.uri)
            return dict.fromkeys(batches, staging_dir)
        staged = _write_partitioned(selected_df, output_columns, staging_dir)
        for index, batch in enumerate(sorted(set(batches) - set(staged))):
            staged[batch] = staging_dir / f"empty-{index}"
            selected_df.select(*output_columns).limit(0).write.parquet(
                staged[batch].uri
            )
        return staged

    def _publish(self, source: Location, target: Location) -> None:
        try:
            source.move_to(target)
        except FileExistsError:
            self.root.spark.read.parquet(source.uri).write.mode("overwrite").parquet(
                target.uri
            )

    def _read_area(self, batches: list[Batch]) -> DataFrame:
        reader = self.root.spark.read
        if self.schema is None:
            reader = reader.option("mergeSchema", len(batches) > 1)
        else:
            reader = reader.schema(self.schema)
        df = reader.parquet(*(self.location(batch).uri for batch in batches))
        if self.schema is None:
            require_no_batch_columns(df.columns)
        folder = lit(batches[0].folder) if len(batches) == 1 else _input_file_folder()
        return df.withColumns(
            {"load_type": lit(batches[0].load_type), "folder": folder}
        )

    def _area(self, load_type: str) -> Location:
        name = (
            load_type
            if load_type in LOAD_TYPES
            else _OTHER_AREA + load_type.encode().hex()
        )
        return self._areas.get(load_type) or self.root / name

    def _load_types(self) -> list[str]:
        encoded = (name for name in self.root.names() if name.startswith(_OTHER_AREA))
        decoded = (
            bytes.fromhex(name.removeprefix(_OTHER_AREA)).decode() for name in encoded
        )
        return [*LOAD_TYPES, *decoded]


def require_no_batch_columns(columns: Iterable[str]) -> None:
    """Raise if a source column would be overwritten by a reserved batch column."""
    if conflicts := [name for name in columns if name.lower() in BATCH_COLUMNS]:
        raise SchemaMismatchError(
            f"The columns {conflicts} tell a row's batch; send them under other names"
        )


def _write_partitioned(
    df: DataFrame, columns: list[str], target: Location
) -> dict[Batch, Location]:
    """Write one partition per batch folder and return the location of each."""
    labelled_df = df.select(*columns, batch_label().alias("_part"))
    partition_dirs = target.write_apart(labelled_df, col("_part"))
    return {
        Batch.from_label(label): target / name for label, name in partition_dirs.items()
    }


def _input_file_folder() -> Column:
    """Extract the batch folder from a row's file path. Slicing is much faster than searching."""
    start = -(octet_length("_metadata.file_name") + len("/") + BATCH_NAME_LENGTH)
    path = col("_metadata.file_path").cast("binary")
    return substring(path, start, BATCH_NAME_LENGTH).cast("string")
