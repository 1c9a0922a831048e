"""Streaming sources for directories that continuously receive Parquet files."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from siltgate import schemas
from siltgate.sources.location import Location


def read_file_stream(location: Location, schema: str | StructType) -> DataFrame:
    """Read a directory or glob of Parquet files as a stream.

    By default, Spark skips files more than a week older than the newest one. ``maxFileAge`` is
    raised because copied files may keep their modification time, and late data must not be dropped.
    """
    reader = location.spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.parquet(location.uri, recursiveFileLookup=True)


@dataclass(frozen=True)
class ChangeFeed:
    """The change data feed of one table.

    Attributes:
        files: Directory or glob containing the change files.
        schema: Schema of the change rows.
        table_id: Changes when the table is recreated, which invalidates existing checkpoints.
        opening: Initial inserts for rows that existed before the feed began, if any.
    """

    files: Location
    schema: str = schemas.CHANGE_FEED
    table_id: str = ""
    opening: DataFrame | None = None

    @property
    def identity(self) -> str:
        """The identifier a consumer stores to verify that it is resuming the same feed."""
        return self.table_id or self.files.uri

    def with_column(self, field: StructField) -> "ChangeFeed":
        """Return a copy with an extra column, which reads as null from files that lack it."""
        field_ddl = f"`{field.name}` {field.dataType.simpleString()}"
        return replace(self, schema=f"{self.schema}, {field_ddl}")

    def stream(self) -> DataFrame:
        """Stream the feed, starting from its first commit."""
        return read_file_stream(self.files, self.schema)
