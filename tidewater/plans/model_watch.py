"""Watching the survival classifier: what it looks at, and whether new passengers still resemble the old."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater import session
from tidewater.functions.bands import age_band, fare_band
from tidewater.functions.text import extract_title
from tidewater.operators.forest import importances
from tidewater.plans import survival
from tidewater.plans.features import encode
from tidewater.plans.passengers import stack_passengers
from tidewater.sources.tables import read_table


def drift_report(known: DataFrame, new: DataFrame) -> DataFrame:
    """Share of each feature's levels among known and new passengers, and the
    feature's drift: half the sum of absolute differences, from 0 to 1.

    A missing value, or one outside all bands, is a level of its own (null).
    An empty table has shares of 0.
    """
    levels = {
        "Sex": F.col("Sex"),
        "Pclass": F.col("Pclass").cast("string"),
        "Embarked": F.col("Embarked"),
        "Cabin": F.col("Cabin"),
        "Family": (F.col("SibSp") + F.col("Parch")).cast("string"),
        "Title": extract_title("Name"),
        "Age": age_band("Age"),
        "Fare": fare_band("Fare"),
    }
    pairs = F.array(*(F.struct(F.lit(name).alias("feature"), level.alias("level")) for name, level in levels.items()))
    sides = known.select(F.inline(pairs), F.lit(1).alias("old")).union(new.select(F.inline(pairs), F.lit(0).alias("old")))
    counts = sides.groupBy("feature", "level").agg(F.sum("old").alias("k"), F.sum(1 - F.col("old")).alias("n"))
    totals = counts.groupBy("feature").agg(F.sum("k").alias("all_k"), F.sum("n").alias("all_n"))
    shares = counts.join(totals, "feature").select(
        "feature",
        "level",
        F.coalesce(F.try_divide("k", "all_k"), F.lit(0.0)).alias("known_share"),
        F.coalesce(F.try_divide("n", "all_n"), F.lit(0.0)).alias("new_share"),
    )
    drift = shares.groupBy("feature").agg((F.sum(F.abs(F.col("known_share") - F.col("new_share"))) / 2).alias("drift"))
    return shares.join(drift, "feature")


def feature_importances(spark: SparkSession, version: str, passengers: DataFrame) -> DataFrame:
    """Importance of every feature in the saved forest, 0 for those it doesn't split on.

    ``passengers`` are encoded with the saved values to list indicators that
    the model has never met.  Nothing is fitted.
    """
    vectorizer, trees = survival.load_model(version)
    names = [*survival.FEATURE_COLUMNS, *vectorizer.stages[0].vocabulary]
    indicators = encode(passengers, survival.load_encoder(spark, version)).select(F.explode("indicators").alias("feature"))
    fixed = spark.createDataFrame(list(enumerate(names)), "place int, feature string")
    split_on = fixed.join(importances(trees).withColumnRenamed("feature", "place"), "place")
    return (
        fixed.select("feature").union(indicators)
        .distinct()
        .join(split_on, "feature", "left")
        .select("feature", F.coalesce("importance", F.lit(0.0)).alias("importance"))
    )


def survival_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passengers to be scored against those the classifier learned from, input by input."""
    session.configure(spark)
    return drift_report(read_table(spark, base_dir, "passengers_train"), read_table(spark, base_dir, "passengers_test"))


def survival_feature_importances(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """The saved forest's feature importances by name; a missing model is an error."""
    session.configure(spark)
    tables = (read_table(spark, base_dir, name) for name in ("passengers_train", "passengers_test"))
    return feature_importances(spark, survival._saved_model(spark, base_dir, model_dir), stack_passengers(*tables))


# ------------------------------------------- expected results in DuckDB SQL

SURVIVAL_DRIFT_REPORT_SQL = """
WITH stacked AS (
    SELECT true AS old, Sex, Pclass, Embarked, Cabin, SibSp, Parch, Name, Age, Fare FROM passengers_train
    UNION ALL
    SELECT false, Sex, Pclass, Embarked, Cabin, SibSp, Parch, Name, Age, Fare FROM passengers_test
),
levels AS (
    SELECT old, unnest(['Sex', 'Pclass', 'Embarked', 'Cabin', 'Family', 'Title', 'Age', 'Fare']) AS feature,
           unnest([Sex, Pclass::VARCHAR, Embarked, Cabin, (SibSp + Parch)::VARCHAR,
                   CASE WHEN strpos(Name, ',') > 0 THEN trim(split_part(split_part(Name, ',', 2), '.', 1)) END,
                   CASE WHEN Age > 0 AND Age <= 80
                        THEN format('({}, {}]', (10 * ceil(Age / 10) - 10)::INT, (10 * ceil(Age / 10))::INT) END,
                   CASE WHEN Fare <= 0 OR Fare > 120 THEN NULL WHEN Fare <= 7.9 THEN 'Low' WHEN Fare <= 14.45 THEN 'Mid'
                        WHEN Fare <= 31.28 THEN 'High_Mid' WHEN Fare <= 120 THEN 'High' END]) AS level
    FROM stacked
),
shares AS (
    SELECT feature, level,
           count(*) FILTER (WHERE old) / (SELECT count(*) FROM passengers_train)::DOUBLE AS known_share,
           count(*) FILTER (WHERE NOT old) / (SELECT count(*) FROM passengers_test)::DOUBLE AS new_share
    FROM levels GROUP BY feature, level
)
SELECT *, sum(abs(known_share - new_share)) OVER (PARTITION BY feature) / 2 AS drift FROM shares
"""
