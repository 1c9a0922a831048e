"""Schemas of the files and tables shared between jobs.

All timestamps are ``timestamp_ntz``, so results do not depend on the session time zone.
"""

LANDING = "id bigint, name string, age bigint, batch_ts timestamp_ntz"

QUARANTINE = (
    "rule_name string, error_message string, faulty_column string, row_payload string, "
    "quarantine_timestamp timestamp_ntz, pipeline_name string, pipeline_id string, "
    "run_id string, load_type string"
)

# Metadata columns that a change feed adds to its source table's schema.
CHANGE_DETAILS = (
    "change_type string, commit_version bigint, commit_timestamp timestamp_ntz, "
    "commit_batch_ts timestamp_ntz"
)

CHANGE_FEED = f"{LANDING}, {CHANGE_DETAILS}"

HISTORY = (
    "id bigint, name string, age bigint, start_at timestamp_ntz, end_at timestamp_ntz"
)

OPERATION_LOG = "source_batch string, inserts bigint, updates bigint, deletes bigint, logged_at timestamp_ntz"

INVALID_RATES = (
    "window_start timestamp_ntz, window_end timestamp_ntz, total_rows bigint, "
    "invalid_rows bigint, invalid_rate double, alert boolean"
)
