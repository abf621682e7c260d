"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidewater.llm.storage import materialize


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Label every vertex of ``edges`` (``a``, ``b``: long) with its component's smallest id.

    Alternates large-star and small-star steps: each vertex hands its smallest
    known neighbour to the others, until all edges point at component roots.
    Hub vertices cost one minimum per edge, never a pair of neighbours.  Each
    round is written to the shared folder.  Returns ``id``, ``component``;
    roots are included.  No edges give an empty table.
    """
    links = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(down, "a")
            .select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
            .where("a <> b")
            .distinct()
        )
        after = materialize(small, name)
        tops = after.select(F.col("b").alias("a")).distinct()
        pending = after.join(tops, "a", "left_semi").limit(1).count()
        repeated = after.groupBy("a").count().where("count > 1").limit(1).count()
        links = after
        if not pending and not repeated:
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
