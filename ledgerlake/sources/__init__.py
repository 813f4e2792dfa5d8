"""Input tables (declared schemas, readers) and table sinks."""

from ledgerlake.sources.tables import SCHEMAS, load, load_many, table_path

__all__ = ["SCHEMAS", "load", "load_many", "table_path"]
