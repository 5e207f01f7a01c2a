"""Readers: the Parquet table folder, raw CSV exports and dropped CSV lines."""

from pulseboard.sources.tables import (ENGAGEMENT_FILES_SCHEMA, ENGAGEMENT_SCHEMA,
                                       EXPORT_SCHEMAS, POSTS_SCHEMA, PROFILE_UPDATES_SCHEMA,
                                       USERS_SCHEMA, read_exports, read_table, table_path)

__all__ = [
    "ENGAGEMENT_FILES_SCHEMA", "ENGAGEMENT_SCHEMA", "EXPORT_SCHEMAS", "POSTS_SCHEMA",
    "PROFILE_UPDATES_SCHEMA", "USERS_SCHEMA", "read_exports", "read_table", "table_path",
]
