"""CSV exports as the original jobs receive them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.sources.tables import INCIDENTS_SCHEMA, PASSENGERS_TRAIN_SCHEMA


def _checking_every_column(rows: DataFrame) -> DataFrame:
    """``rows`` with a condition that always holds but needs all columns.

    Spark parses only the columns a query reads; a bad value in any other one
    would pass unseen, even in a count.
    """
    return rows.where(F.xxhash64(*rows.columns).bitwiseAND(F.lit(0)) == 0)


def read_csv_strict(
    spark: SparkSession,
    path: str,
    schema: str,
    encoding: str = "ISO-8859-1",
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
) -> DataFrame:
    """Read a headed CSV with declared types, failing the job on a bad row.

    ``FAILFAST`` raises on a row with the wrong number of fields or a value
    that does not parse as its column type, in whichever column and whatever
    the query reads.  ``ISO-8859-1`` is the Java name of Latin-1.
    """
    return _checking_every_column(
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("encoding", encoding)
        .option("escape", '"')
        .option("timestampFormat", timestamp_format)
        .option("timestampNTZFormat", timestamp_format)
        .option("enforceSchema", False)
        .csv(path)
    )


def read_incident_csv(spark: SparkSession, path: str) -> DataFrame:
    """The incident export: Latin-1, header, declared types, fail-fast."""
    return read_csv_strict(spark, path, INCIDENTS_SCHEMA)


def read_csv_quoted(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a headed UTF-8 CSV whose quoted fields double their inner quotes.

    ``escape='"'`` makes ``""`` inside a quoted field a literal quote (Spark's
    default escape is a backslash, which would mangle such names).  An empty
    field is a missing value.  A bad row fails the job as in ``read_csv_strict``.
    """
    return _checking_every_column(
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_passenger_csv(spark: SparkSession, path: str) -> DataFrame:
    """The labelled passenger export."""
    return read_csv_quoted(spark, path, PASSENGERS_TRAIN_SCHEMA)
