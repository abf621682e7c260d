"""Shared-folder results and table reading used by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater import session


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the folder all executors share and read it back.

    Later steps then start from files that survive lost executors, and Spark
    knows the size of what it reads when it plans the next join.
    """
    spark = df.sparkSession
    path = session.work_path(spark, name, fresh=True)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def discard(df: DataFrame) -> None:
    """Delete the files of a result that ``materialize`` wrote and nothing reads any more."""
    spark = df.sparkSession
    for folder in {f.rsplit("/", 1)[0] for f in df.inputFiles()}:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
