"""Validated batch loads for PySpark with quarantine, change feed, SCD Type 2 history and replay."""

from siltgate.batches import Batch, Status
from siltgate.operators.history import HistorySpec
from siltgate.operators.quarantine import RunContext
from siltgate.operators.rules import Rule
from siltgate.settings import Layout, Settings
from siltgate.site import Site

__all__ = [
    "Batch",
    "HistorySpec",
    "Layout",
    "Rule",
    "RunContext",
    "Settings",
    "Site",
    "Status",
]
