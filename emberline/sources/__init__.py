"""Sources and sinks: typed tables, delimited text, plain text and their writers."""
from emberline.sources.ingest import ingest_text_table, read_text_table
from emberline.sources.tables import SCHEMAS, TABLE_NAMES, load_table, stream_table

__all__ = [
    "SCHEMAS",
    "TABLE_NAMES",
    "load_table",
    "stream_table",
    "read_text_table",
    "ingest_text_table",
]
