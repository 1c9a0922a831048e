"""The folders and tables of one site, shared by all jobs."""

from pyspark.sql import SparkSession

from siltgate import schemas
from siltgate.batches import FULL, PARTIAL
from siltgate.functions.literals import to_struct_type
from siltgate.settings import Settings
from siltgate.sources.batch_folders import BatchFolders, require_no_batch_columns
from siltgate.sources.bronze import BronzeTable
from siltgate.sources.location import Location
from siltgate.sources.outbox import Outbox
from siltgate.sources.quarantine import QuarantineTable
from siltgate.sources.silver import SilverTable
from siltgate.sources.tables import Table


class Site:
    """A primary site or a replica. Nothing is created until a job writes it.

    The primary site writes to its ``outbox``; a replica's ``outbox`` is a replicated copy of it.
    """

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.layout = settings.layout
        self.threshold = settings.threshold
        self.state_partitions = settings.state_partitions
        self.root = Location(spark, settings.root)

        def resolve_path(path: str, default: str) -> Location:
            return Location(spark, path) if path else self.root / default

        landing_paths = {FULL: settings.landing_full, PARTIAL: settings.landing_partial}
        schema = self.layout.schema
        require_no_batch_columns(to_struct_type(schema).names if schema else [])
        self.landing = BatchFolders(
            self.root / "landing",
            schema,
            {load_type: path for load_type, path in landing_paths.items() if path},
        )
        self.outbox = Outbox(
            resolve_path(settings.outbox, "outbox"), schema, settings.trusted_outbox
        )
        self.bronze = BronzeTable(
            resolve_path(settings.bronze, "bronze"),
            self.layout.keys,
            schema or schemas.LANDING,
        )
        self.silver = SilverTable(resolve_path(settings.silver, "silver"))
        self.quarantine = QuarantineTable(
            resolve_path(settings.quarantine, "quarantine")
        )
        self.operation_log = Table(
            resolve_path(settings.operation_log, "operation_log"), schemas.OPERATION_LOG
        )
        self.checkpoints = resolve_path(settings.checkpoints, "checkpoints")
