"""Audit folder replication to the replica site by comparing both sites' file listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_and, bool_or, col, count, count_if, when

from siltgate.operators.landing import filter_batch_folders


def audit_transfers(files: DataFrame) -> DataFrame:
    """Return file mismatch counts, ``status`` and ``safe_to_replay`` for each batch folder.

    ``files`` has one row per file in either ``area``, with ``bytes_sent`` and ``bytes_arrived``,
    each null if that site lacks the file. A batch is ``whole`` if both sites list the same files
    with the same sizes; a success marker does not prove completeness, and a leftover file would be
    read as data. A batch is safe to replay if it is ``whole``, has a clean folder, and no earlier
    clean folder that was sent has a mismatch.
    """
    bytes_sent = col("bytes_sent")
    bytes_arrived = col("bytes_arrived")
    is_clean = col("area") == "clean"
    status = (
        when(count(bytes_sent) == 0, "never_sent")
        .when(count(bytes_arrived) == 0, "absent")
        .when(bool_and(bytes_sent.eqNullSafe(bytes_arrived)), "whole")
        .otherwise("incomplete")
    )
    folders = (
        filter_batch_folders(files)
        .groupBy("folder")
        .agg(
            count(bytes_sent).alias("files_sent"),
            count_if(bytes_sent.isNotNull() & bytes_arrived.isNull()).alias(
                "files_missing"
            ),
            count_if(bytes_sent != bytes_arrived).alias("files_of_wrong_size"),
            count_if(bytes_sent.isNull() & bytes_arrived.isNotNull()).alias(
                "leftover_files"
            ),
            status.alias("status"),
            bool_or(is_clean & bytes_sent.isNotNull()).alias("_is_load"),
            bool_or(is_clean & ~bytes_sent.eqNullSafe(bytes_arrived)).alias("_faulty"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per batch.
    after_gap = bool_or(col("_is_load") & col("_faulty")).over(Window.orderBy("folder"))
    is_safe = col("_is_load") & (col("status") == "whole") & ~after_gap
    return folders.withColumn("safe_to_replay", is_safe).drop("_is_load", "_faulty")
