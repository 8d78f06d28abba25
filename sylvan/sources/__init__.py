"""Input schemas, raw readers, partitioned ingest and site slices."""

from .schemas import SCHEMAS
from .tables import conform, ingest_table, load_sites, read_source, read_table, table_path, write_by_site

__all__ = ["SCHEMAS", "conform", "ingest_table", "load_sites", "read_source", "read_table", "table_path",
           "write_by_site"]
