"""Data retention: purge people who left by a cutoff from the history and quarantine tables."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, zeroifnull

from siltgate.functions.literals import schema_to_ddl
from siltgate.functions.payload import from_payload
from siltgate.operators.periods import find_departed_keys
from siltgate.operators.skew import join_per_key
from siltgate.session import pin
from siltgate.site import Site

log = logging.getLogger(__name__)


def erase_departed(site: Site, cutoff: str | datetime) -> DataFrame:
    """Rewrite the history and quarantine tables without the keys that departed by the cutoff.

    Returns each erased key with ``left_at``, ``versions_erased`` and ``errors_erased``. Quarantine
    records with no parsable key in their payload are kept, and the current state is unchanged.

    Afterwards, neither table depends on its earlier versions or adopted files, but those still
    contain the erased rows. This job deletes no stored files; it logs what still needs deleting.
    """
    keys = site.layout.keys
    departed_df = pin(
        find_departed_keys(site.silver.read(), site.bronze.read(), keys, cutoff)
    )
    departed_keys_df = departed_df.select(*keys)

    def join_departed_keys(records_df: DataFrame, how: str) -> DataFrame:
        payload_key = from_payload(col("row_payload"), schema_to_ddl(departed_keys_df))
        join_keys_df = departed_keys_df.select(struct(*keys).alias("_owner"))
        return join_per_key(
            records_df.withColumn("_owner", payload_key), join_keys_df, ["_owner"], how
        )

    error_counts_df = (
        join_departed_keys(site.quarantine.read(), "left_semi")
        .select("_owner.*")
        .groupBy(*keys)
        .count()
    )
    summary_df = pin(
        departed_df.join(error_counts_df, list(keys), "left").select(
            *keys,
            "left_at",
            col("versions").alias("versions_erased"),
            zeroifnull("count").alias("errors_erased"),
        )
    )
    if not summary_df.isEmpty():
        # Departed keys come from the history, so purge it last to let an interrupted job be rerun.
        site.quarantine.rewrite(
            lambda records_df: join_departed_keys(records_df, "left_anti").drop(
                "_owner"
            )
        )
        site.silver.erase(departed_keys_df)
        for table in (site.quarantine, site.silver):
            log.warning(
                "Delete all but the newest version in %s, and adopted files", table.root
            )
    return summary_df
