"""Where data comes from and where results go: the Parquet tables of the
input layout, plain text files, and key/value text output folders."""

from tally.sources.tables import (
    SCHEMAS,
    load_table,
    read_lines,
    visible_files,
)

__all__ = [
    "SCHEMAS", "load_table", "read_lines", "visible_files",
    
]
