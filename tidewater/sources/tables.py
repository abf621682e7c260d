"""Schemas (as DDL strings) of the raw inputs and a reader for their Parquet copies.

Column names are kept as the source exports spell them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OFFENSE_CODES_SCHEMA = "CODE int, NAME string"

INCIDENTS_SCHEMA = (
    "INCIDENT_NUMBER string, OFFENSE_CODE int, DISTRICT string, REPORTING_AREA string, "
    "SHOOTING string, OCCURRED_ON_DATE timestamp_ntz, YEAR int, MONTH int, "
    "DAY_OF_WEEK string, HOUR int, UCR_PART string, STREET string, Lat double, Long double"
)

WEBLOG_LINES_SCHEMA = "path string, line_no bigint, message string"

PASSENGERS_TRAIN_SCHEMA = (
    "PassengerId bigint, Survived int, Pclass int, Name string, Sex string, Age double, "
    "SibSp int, Parch int, Ticket string, Fare double, Cabin string, Embarked string"
)

PASSENGERS_TEST_SCHEMA = PASSENGERS_TRAIN_SCHEMA.replace("Survived int, ", "")

SCHEMAS = {
    "offense_codes": OFFENSE_CODES_SCHEMA,
    "incidents": INCIDENTS_SCHEMA,
    "weblog_lines": WEBLOG_LINES_SCHEMA,
    "passengers_train": PASSENGERS_TRAIN_SCHEMA,
    "passengers_test": PASSENGERS_TEST_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema.

    The schema is given, so no footer inference job runs, and Catalyst prunes
    columns and pushes filters into the scan.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
