"""Distinct counts kept as sketches that can be merged.

Each delivery of rows leaves one small sketch per column.  The estimate for all
rows comes from merging sketches, so new rows never make the old ones be read
again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.sources import commits

# 2 ** 14 registers: a relative standard deviation of 0.8 %.
_PRECISION = 14
_SCHEMA = "column_name string, sketch binary, nulls bigint, rows bigint"


def column_sketches(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``sketch`` of its distinct non-null values, ``nulls`` and ``rows``."""
    values = (F.struct(F.lit(c).alias("column_name"), F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(f"`{c}`")).alias("h")) for c in columns or df.columns)
    return (
        df.select(F.explode(F.array(*values)).alias("c")).select("c.*").groupBy("column_name")
        .agg(F.hll_sketch_agg("h", _PRECISION).alias("sketch"), F.count_if(F.col("h").isNull()).alias("nulls"), F.count("*").alias("rows"))
    )


def add_rows(rows: DataFrame, store: str, delivery: str) -> None:
    """Keep the sketches of one delivery below ``store``; one that comes again replaces itself."""
    part = f"{store}/parts/{uuid.uuid4().hex[:12]}"
    column_sketches(rows).coalesce(1).write.parquet(part)
    commits.commit(rows.sparkSession, store, {"delivery": delivery, "part": part[len(store) + 1 :]})


def stored_distinct_counts(spark: SparkSession, store: str) -> DataFrame:
    """Estimated distinct values, exact nulls and rows per column over all deliveries."""
    latest = {r["delivery"]: f"{store}/{r['part']}" for _, r in commits.history(spark, store)}
    parts = spark.read.schema(_SCHEMA).parquet(*latest.values()) if latest else spark.createDataFrame([], _SCHEMA)
    return parts.groupBy("column_name").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"), F.sum("nulls").alias("exact_nulls"), F.sum("rows").alias("rows")
    )
