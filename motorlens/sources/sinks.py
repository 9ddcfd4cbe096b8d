"""Writers: replaced tables, report exports in several formats and intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorlens.session import fresh_workspace, workspace


def job_table(spark: SparkSession, name: str) -> str:
    """Default location of a job's output table under the session's checkpoint root."""
    return workspace(spark, f"tables/{name}")


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the Parquet table at ``path``, in place of an earlier one, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Options that keep dates and timestamps unambiguous in text formats; NULL stays empty
# in CSV (never the text 'NaT') and absent in JSON.
TEXT_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}


def export_tables(
    spark: SparkSession, tables: dict[str, DataFrame], path: str, formats=("parquet", "csv", "json")
) -> str:
    """Write report tables to ``{path}/{format}/{table}``, in place of earlier ones.

    Each table is computed once if Parquet comes first; the other formats are written from that copy.
    """
    root = path.rstrip("/")
    for name, df in tables.items():
        written = None
        for fmt in formats:
            w = (df if written is None else written).write.mode("overwrite").format(fmt)
            if fmt == "csv":
                w = w.option("header", True)
            if fmt in ("csv", "json"):
                for k, v in TEXT_OPTIONS.items():
                    w = w.option(k, v)
            w.save(f"{root}/{fmt}/{name}")
            if fmt == "parquet":
                written = read_export(spark, root, name, df.schema, fmt)
    return root


def read_export(spark: SparkSession, root: str, name: str, schema, fmt: str) -> DataFrame:
    r = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        r = r.option("header", True)
    if fmt in ("csv", "json"):
        for k, v in TEXT_OPTIONS.items():
            r = r.option(k, v)
    return r.load(f"{root}/{fmt}/{name}")


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint root and read it back.

    Cuts the lineage (a lost executor re-reads the files instead of recomputing the
    plan) and lets several aggregates share one computation even where their pruned
    plans would differ. Costs one pass, unlike ``checkpoint()`` on an uncached frame.
    """
    path = fresh_workspace(spark, f"materialized/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
