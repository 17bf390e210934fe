"""Reading the billing tables, and ingest checks that quarantine malformed rows."""

from acctmend.sources.tables import Tables, read_table, table_path

__all__ = ["Tables", "read_table", "table_path"]
