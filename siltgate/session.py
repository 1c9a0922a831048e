"""Spark session setup and the shared directory for intermediate results."""

import re
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    # A single job generates more classes than the default codegen cache holds, and reuses many.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The jobs add no classes to a session, and isolation recompiles generated code per session.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark sizes tasks by compressed bytes. Narrow rows expand more than tenfold when sorted or
# hashed, so the default 64 or 128 MB partitions can take a gigabyte of memory.
_TASK_BYTES = 16 << 20
_TASK_SIZE_CONFIG_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)

# Tasks that write fewer partitions than this skip the sort. Each open file uses buffer memory.
_CONCURRENT_WRITERS_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

# Per session: the number of active ``small_tasks`` contexts and the config values to restore.
_open_blocks: Counter[SparkSession] = Counter()
_replaced: dict[SparkSession, dict[str, str | None]] = {}
_blocks_lock = threading.Lock()


def build_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and resources come from ``spark-submit``."""
    spark_config = {**_DEFAULTS, **(config or {})}
    return (
        SparkSession.builder.appName("siltgate").config(map=spark_config).getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="siltgate-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/siltgate-{uuid.uuid4().hex}"


def pin(rows: DataFrame, path: str = "") -> DataFrame:
    """Materialize a DataFrame as Parquet, by default in the shared directory, and read it back.

    The result survives executor loss and gives the optimizer an accurate size for join planning.
    """
    path = path or new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition sizes, so larger inputs add tasks instead of memory per task.

    Sizes already set below the cap are kept. Contexts may nest or overlap across threads;
    the original session config is restored when the last one exits.
    """
    with _blocks_lock:
        if not _open_blocks[spark]:
            keys_to_cap = [
                key
                for key in _TASK_SIZE_CONFIG_KEYS
                if _parse_bytes(spark.conf.get(key)) > _TASK_BYTES
            ]
            overrides = (
                dict.fromkeys(keys_to_cap, str(_TASK_BYTES))
                | _CONCURRENT_WRITERS_CONFIG
            )
            _replaced[spark] = {key: spark.conf.get(key, None) for key in overrides}
            _configure(spark, overrides)
        _open_blocks[spark] += 1
    try:
        yield
    finally:
        with _blocks_lock:
            _open_blocks[spark] -= 1
            if not _open_blocks[spark]:
                del _open_blocks[spark]
                _configure(spark, _replaced.pop(spark))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently. Wait for all, then raise the first error."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def _configure(spark: SparkSession, config: Mapping[str, str | None]) -> None:
    for key, value in config.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _parse_bytes(size: str) -> int:
    """Convert a Spark size string, such as ``64MB`` or ``134217728b``, to bytes."""
    number, unit = re.fullmatch(
        r"([0-9]+)([kmgtp]?)i?b?", size.strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
