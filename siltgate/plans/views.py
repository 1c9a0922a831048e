"""Temporary views for querying a site's stored tables in SQL."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from siltgate.site import Site


class TableNames(NamedTuple):
    """SQL view names for a site's tables. Sites that share a session need distinct names."""

    bronze: str = "bronze"
    silver: str = "silver"
    quarantine: str = "quarantine"
    operation_log: str = "operation_log"

    @classmethod
    def prefixed(cls, prefix: str) -> "TableNames":
        """Return the default names with the given prefix."""
        return cls(*(prefix + name for name in cls()))


DEFAULT_TABLE_NAMES = TableNames()


def register_views(site: Site, names: TableNames = DEFAULT_TABLE_NAMES) -> None:
    """Register each table's current snapshot as a temp view. Missing tables give empty views."""
    for table, name in names._asdict().items():
        getattr(site, table).read().createOrReplaceTempView(name)


def run_sql(
    site: Site, statement: str, names: TableNames = DEFAULT_TABLE_NAMES
) -> DataFrame:
    """Register the site's tables as temp views and run a SQL statement against them."""
    register_views(site, names)
    return site.spark.sql(statement)
