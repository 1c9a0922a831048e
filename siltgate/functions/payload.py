"""JSON serialization of the rejected row stored in a quarantine record."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, struct, to_json


def to_payload(columns: Sequence[str]) -> Column:
    """Serialize the columns to a compact JSON object, omitting null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "true"})


def from_payload(payload: Column, schema: str) -> Column:
    """Parse a JSON payload into a struct. Missing or malformed fields are null."""
    return from_json(payload, schema, {"allowSingleQuotes": "false"})
