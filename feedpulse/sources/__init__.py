"""Sources and sinks: declared schemas, table readers, the mart store and result tables."""

from feedpulse.sources.mart_store import (
    append_mart_rows,
    create_mart_table,
    overwrite_mart_days,
    read_mart,
)
from feedpulse.sources.results import (
    publish_alert_verdicts,
    publish_report_cards,
    read_alerts,
    read_report_cards,
)
from feedpulse.sources.schemas import FEED_SCHEMA, MART_SCHEMA, MESSAGE_SCHEMA
from feedpulse.sources.tables import (
    SchemaMismatch,
    conform,
    read_feed_actions,
    read_message_actions,
    read_stored_mart,
    read_table,
    stream_table,
    table_path,
)

__all__ = [
    "FEED_SCHEMA",
    "MART_SCHEMA",
    "MESSAGE_SCHEMA",
    "SchemaMismatch",
    "append_mart_rows",
    "conform",
    "create_mart_table",
    "overwrite_mart_days",
    "publish_alert_verdicts",
    "publish_report_cards",
    "read_alerts",
    "read_feed_actions",
    "read_mart",
    "read_message_actions",
    "read_report_cards",
    "read_stored_mart",
    "read_table",
    "stream_table",
    "table_path",
]
