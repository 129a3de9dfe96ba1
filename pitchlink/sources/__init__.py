"""Input schemas, readers and the table store."""

from pitchlink.sources.readers import read_source, read_table, register
from pitchlink.sources.schemas import RATINGS, SCHEMAS
from pitchlink.sources.store import TableStore, save_as_table, shared_dir

__all__ = [
    "RATINGS",
    "SCHEMAS",
    "TableStore",
    "read_source",
    "read_table",
    "register",
    "save_as_table",
    "shared_dir",
]
