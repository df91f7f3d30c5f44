"""Where season tables come from: Parquet tables with declared schemas, JDBC
extracts, and typed reads of published report files."""

from seasonbook.sources.guards import require_non_empty
from seasonbook.sources.tables import SEASON_TABLES, TABLE_SCHEMAS, read_season_table

__all__ = ["require_non_empty", "SEASON_TABLES", "TABLE_SCHEMAS", "read_season_table"]
