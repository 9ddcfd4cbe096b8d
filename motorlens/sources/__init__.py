"""Table schemas, readers and writers."""

from motorlens.sources.schemas import SCHEMAS
from motorlens.sources.tables import Tables, read_overrides, read_table

__all__ = ["SCHEMAS", "Tables", "read_overrides", "read_table"]
