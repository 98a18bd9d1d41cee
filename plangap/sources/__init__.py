"""Sources and sinks: landed inputs, CSV files, documents, views and the table store."""

from plangap.sources.readers import read_documents, read_input, read_raw_csv, read_registry_pages, read_text_csv
from plangap.sources.store import TableStore

__all__ = [
    "TableStore",
    "read_documents",
    "read_input",
    "read_raw_csv",
    "read_registry_pages",
    "read_text_csv",
]
