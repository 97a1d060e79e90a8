"""Readers for landed message logs, in batch and as streams."""

from .logs import (LOG_SCHEMA, TOPIC_LOG_SCHEMA, distinct_records, identity_columns,
                   load_records, log_path, log_schema, read_log)

__all__ = ["LOG_SCHEMA", "TOPIC_LOG_SCHEMA", "distinct_records", "identity_columns",
           "load_records", "log_path", "log_schema", "read_log"]
