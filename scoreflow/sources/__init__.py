"""Readers: declared-schema tables, text lines, event streams and topic records."""

from scoreflow.sources.tables import (
    BOUNDED_EVENT_SCHEMA,
    EVENT_COLUMNS,
    GAME_EVENT_SCHEMA,
    LINE_SCHEMA,
    TOPIC_RECORD_SCHEMA,
    from_values,
    read_bounded_events,
    read_declared,
    read_game_events,
    read_line_table,
    read_table,
    read_text_files,
    table_path,
)

__all__ = [
    "BOUNDED_EVENT_SCHEMA",
    "EVENT_COLUMNS",
    "GAME_EVENT_SCHEMA",
    "LINE_SCHEMA",
    "TOPIC_RECORD_SCHEMA",
    "from_values",
    "read_bounded_events",
    "read_declared",
    "read_game_events",
    "read_line_table",
    "read_table",
    "read_text_files",
    "table_path",
]
