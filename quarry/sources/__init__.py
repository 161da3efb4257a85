"""Reading and writing tables: Parquet tables, delimited files, paged JSON and layer publishing."""

from quarry.sources.files import (
    append_rows,
    full_refresh,
    import_tables,
    read_csv_inferred,
    read_csv_quoted,
    read_csv_typed,
    write_csv,
)
from quarry.sources.tables import read_table, read_tables

__all__ = [
    "append_rows",
    "full_refresh",
    "import_tables",
    "read_csv_inferred",
    "read_csv_quoted",
    "read_csv_typed",
    "read_table",
    "read_tables",
    "write_csv",
]
