"""Raw access-log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``, whole, as ``message``.

    The files are not parsed as CSV even when named so: a line's commas
    belong to the log grammar.  ``path`` names the file each line came from.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("message")
    )
