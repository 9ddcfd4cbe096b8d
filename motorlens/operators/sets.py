"""Set operations over key tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_keys(*sets: DataFrame) -> DataFrame:
    """Distinct union of single- or multi-column key tables with the same columns."""
    out = sets[0]
    for s in sets[1:]:
        out = out.unionByName(s)
    return out.dropna().distinct()


def union_preferring(
    primary: DataFrame,
    fallback: DataFrame,
    key: Sequence[str],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """All primary rows plus the fallback rows whose key the primary lacks.

    Columns missing on either side become typed NULLs; ``defaults`` fills constants into
    the fallback rows.
    """
    extra = fallback.join(primary.select(*key).dropna().distinct(), list(key), "left_anti")
    for name, value in (defaults or {}).items():
        extra = extra.withColumn(name, F.lit(value))
    return primary.unionByName(extra, allowMissingColumns=True)
