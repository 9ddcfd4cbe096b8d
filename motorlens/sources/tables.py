"""Readers for the logical tables and the small correction files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.sources.schemas import SCHEMAS, return_overrides


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``{root}/{name}.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def load_table(
    spark: SparkSession,
    source: str,
    schema,
    renames: dict[str, str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Scan a table (a catalog name or a path) and map its physical columns to a logical
    schema: rename first, then select the schema's columns with safe casts.

    Columns the source lacks become typed NULLs, so two sources with different physical
    names and types yield the same logical table.
    """
    df = spark.table(source) if fmt == "table" else spark.read.format(fmt).load(source)
    if renames:
        df = df.withColumnsRenamed(renames)
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_overrides(spark: SparkSession, path: str | None) -> DataFrame:
    """Read a return-override CSV (header row; ids as text, the date typed).

    ``None`` gives an empty table with the same schema, so callers need no special case.
    """
    if path is None:
        return spark.createDataFrame([], return_overrides())
    return (
        spark.read.schema(return_overrides())
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


class Tables:
    """Lazy accessors for every logical table under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            df = read_table(self.spark, self.root, name)
            setattr(self, name, df)
            return df
        raise AttributeError(name)

    @cached_property
    def names(self) -> tuple[str, ...]:
        return tuple(SCHEMAS)
