"""Writers for results: one-file Parquet, partitioned event tables, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def write_single_parquet(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with one Parquet file, optionally sorted.

    Meant for small results (one row per district and the like).  The single
    partition comes from a shuffle of the final rows, so the stages that
    produce them keep their full parallelism.
    """
    out = df.repartition(1)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    out.write.mode("overwrite").parquet(path)


def append_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Append rows to a Parquet table partitioned by ``partition_col``.

    A ``rebalance`` on the partition column clusters each value's rows
    before writing, so every task writes few, large files instead of one
    small file per value it happens to hold; adaptive execution splits a
    value holding a large share of the rows over several tasks and merges
    small ones.  Files are also capped in rows.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("append")
        .option("maxRecordsPerFile", 5_000_000)
        .partitionBy(partition_col)
        .parquet(path)
    )


def write_csv_report(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headed CSV report (no index column)."""
    df.write.mode("overwrite").option("header", True).csv(path)


def json_records(df: DataFrame, columns: list[str], name: str = "record") -> DataFrame:
    """One flat JSON object per row holding ``columns``."""
    return df.withColumn(name, F.to_json(F.struct(*columns)))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with JSON lines, one object per row."""
    df.write.mode("overwrite").json(path)
