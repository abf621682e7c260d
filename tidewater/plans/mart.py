"""District crime mart and the data-quality audits that precede it.

Inputs: an offense dictionary (``CODE``, ``NAME``) whose codes repeat with
different names, and an incident fact table.  The mart gives, per district:
the number of incidents, the median number of incidents per month, the
three most frequent crime types, and the mean coordinates.

Plan shape.  The fact table is scanned once, joined map-side to the
deduplicated dictionary (broadcast if small) and reduced to one
row per (district, year, month, crime type) with partial aggregation on
every task.  That shuffle is keyed on all four columns, so a district
holding a large share of the rows is spread over many reducers.  The
reduced table is bounded by districts x months x crime types, not by the
number of incidents; it is then clustered by district once and every
metric comes out of one window pass and one aggregate, with no joins
between metric branches.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater import session
from tidewater.functions.text import fill_constant, prefix_before
from tidewater.operators.joins import lookup_join
from tidewater.operators.profile import any_null_rows, approx_distinct_counts, null_counts
from tidewater.operators.ranking import keep_greatest, top_n
from tidewater.sources.csv import read_csv_strict
from tidewater.sources.sinks import write_single_parquet
from tidewater.sources.tables import INCIDENTS_SCHEMA, OFFENSE_CODES_SCHEMA, read_table

MISSING_DISTRICT = "N/A"
SENTINEL = -1.0


# ---------------------------------------------------------------- dictionary


def offense_dictionary(codes: DataFrame) -> DataFrame:
    """One row per non-null CODE: the greatest NAME and its crime type.

    The crime type is the name before its first ``' -'``; ``'HIT-AND-RUN -
    INJURY'`` gives ``'HIT-AND-RUN'``.
    """
    kept = keep_greatest(codes.where(F.col("CODE").isNotNull()), ["CODE"], "NAME")
    return kept.select("CODE", "NAME", prefix_before("NAME").alias("CRIME_TYPE"))


def offense_duplicates(codes: DataFrame) -> DataFrame:
    """Rows per code and the code's non-null names (sorted, repeats kept).

    The name list of a code is bounded by the dictionary, not the facts.
    """
    return (
        codes.where(F.col("CODE").isNotNull())
        .groupBy("CODE")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sort_array(F.collect_list("NAME")).alias("names"),
        )
    )


# ------------------------------------------------------------------ enriched


def valid_coords(lat: str = "Lat", lng: str = "Long") -> F.Column:
    """Both coordinates present and neither equal to the -1 sentinel."""
    return (
        F.col(lat).isNotNull()
        & F.col(lng).isNotNull()
        & (F.col(lat) != F.lit(SENTINEL))
        & (F.col(lng) != F.lit(SENTINEL))
    )


def invalid_coords(lat: str = "Lat", lng: str = "Long") -> F.Column:
    """Either coordinate null, or both equal to the sentinel.

    Not the complement of ``valid_coords``: a row with exactly one -1 and
    no null is in neither set.
    """
    return (
        F.col(lat).isNull()
        | F.col(lng).isNull()
        | ((F.col(lat) == F.lit(SENTINEL)) & (F.col(lng) == F.lit(SENTINEL)))
    )


def enrich_incidents(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Incidents joined to the deduplicated dictionary, district filled.

    Inner join: incidents with a null or unknown code are not used by any
    metric.  Repeated incident rows stay repeated.
    """
    facts = incidents.select("DISTRICT", "YEAR", "MONTH", "OFFENSE_CODE", "Lat", "Long")
    dictionary = offense_dictionary(codes).select(
        F.col("CODE").alias("OFFENSE_CODE"), "CRIME_TYPE"
    )
    joined = lookup_join(facts, dictionary, "OFFENSE_CODE")
    return joined.select(
        fill_constant("DISTRICT", MISSING_DISTRICT).alias("DISTRICT"),
        "YEAR",
        "MONTH",
        "OFFENSE_CODE",
        "Lat",
        "Long",
        "CRIME_TYPE",
    )


# ------------------------------------------------------------------- metrics


def monthly_type_cells(enriched: DataFrame) -> DataFrame:
    """Used rows, valid-coordinate rows and coordinate sums per
    (DISTRICT, YEAR, MONTH, CRIME_TYPE): the one shuffle of the facts."""
    valid = valid_coords()
    return enriched.groupBy("DISTRICT", "YEAR", "MONTH", "CRIME_TYPE").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(valid).alias("valid"),
        F.sum(F.when(valid, F.col("Lat"))).alias("sum_lat"),
        F.sum(F.when(valid, F.col("Long"))).alias("sum_lng"),
    )


def lower_median(values: F.Column) -> F.Column:
    """Element ceil(n/2) of the ascending array ``values`` (null if empty)."""
    s = F.array_sort(values)
    return F.when(F.size(s) > 0, F.element_at(s, ((F.size(s) + 1) / 2).cast("int")))


def top_types_text(cells: F.Column, k: int = 3, sep: str = ", ") -> F.Column:
    """Join the crime types of the ``k`` first (−count, type) structs."""
    ranked = F.slice(F.array_sort(cells), 1, k)
    return F.array_join(F.transform(ranked, lambda c: c["CRIME_TYPE"]), sep)


def district_metrics(enriched: DataFrame, top_k: int = 3) -> DataFrame:
    """Every per-district metric from one reduced table.

    Columns: DISTRICT, crimes_total, crimes_monthly (lower median of the
    monthly counts, months with no used rows left out), frequent_crime_types
    (top ``top_k`` non-null types by count, ties by type ascending), lat, lng
    (means over valid coordinates) and valid_rows.
    """
    cells = monthly_type_cells(enriched).repartition("DISTRICT")
    # Two window orders, each carrying a whole-partition sum and a first-row
    # marker, so the cells are sorted twice rather than once per expression.
    whole = (Window.unboundedPreceding, Window.unboundedFollowing)
    by_month = Window.partitionBy("DISTRICT", "YEAR", "MONTH").orderBy("CRIME_TYPE")
    by_type = Window.partitionBy("DISTRICT", "CRIME_TYPE").orderBy("YEAR", "MONTH")
    marked = cells.select(
        "*",
        F.sum("n").over(by_month.rowsBetween(*whole)).alias("month_n"),
        F.sum("n").over(by_type.rowsBetween(*whole)).alias("type_n"),
        (F.row_number().over(by_month) == 1).alias("first_of_month"),
        (F.row_number().over(by_type) == 1).alias("first_of_type"),
    )
    type_cell = F.struct((-F.col("type_n")).alias("neg_n"), F.col("CRIME_TYPE"))
    valid_rows = F.sum("valid")
    return marked.groupBy("DISTRICT").agg(
        F.sum("n").alias("crimes_total"),
        lower_median(F.collect_list(F.when(F.col("first_of_month"), F.col("month_n"))))
        .cast("bigint")
        .alias("crimes_monthly"),
        top_types_text(
            F.collect_list(
                F.when(F.col("first_of_type") & F.col("CRIME_TYPE").isNotNull(), type_cell)
            ),
            top_k,
        ).alias("frequent_crime_types"),
        (F.sum("sum_lat") / valid_rows).alias("lat"),
        (F.sum("sum_lng") / valid_rows).alias("lng"),
        valid_rows.cast("bigint").alias("valid_rows"),
    )


MART_COLUMNS = ["DISTRICT", "crimes_total", "crimes_monthly", "frequent_crime_types", "lat", "lng"]


def district_mart(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """The mart: districts with at least one valid coordinate, sorted."""
    m = district_metrics(enrich_incidents(incidents, codes))
    return m.where(F.col("valid_rows") > 0).select(*MART_COLUMNS).orderBy("DISTRICT")


def monthly_counts(enriched: DataFrame) -> DataFrame:
    """Used rows per (DISTRICT, YEAR, MONTH); null year or month is a group."""
    return enriched.groupBy("DISTRICT", "YEAR", "MONTH").agg(F.count(F.lit(1)).alias("crimes"))


def crime_type_counts(enriched: DataFrame) -> DataFrame:
    """Used rows per (DISTRICT, CRIME_TYPE); a null type is a group."""
    return enriched.groupBy("DISTRICT", "CRIME_TYPE").agg(F.count(F.lit(1)).alias("crimes"))


def district_top_types(
    incidents: DataFrame, codes: DataFrame, district: str, n: int = 10
) -> DataFrame:
    """The ``n`` most frequent non-null crime types of one district.

    The district test runs on the raw column before the lookup, so it
    reaches the Parquet scan as a pushed filter; the missing-district label
    also matches nulls.
    """
    raw = F.col("DISTRICT") == F.lit(district)
    if district == MISSING_DISTRICT:
        raw = raw | F.col("DISTRICT").isNull()
    enriched = enrich_incidents(incidents.where(raw), codes)
    counts = (
        enriched.where(F.col("CRIME_TYPE").isNotNull())
        .groupBy("CRIME_TYPE")
        .agg(F.count(F.lit(1)).alias("crimes"))
    )
    ranked = top_n(counts, [F.desc("crimes"), F.asc("CRIME_TYPE")], n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "CRIME_TYPE", "crimes")


def unknown_code_share(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Per district: incidents, those the mart cannot use (null code or a code
    missing from the dictionary), and their percentage.

    One left join to the distinct dictionary codes (broadcast behind a size
    check) and one grouped aggregate.
    """
    known = codes.where(F.col("CODE").isNotNull()).select(F.col("CODE").alias("OFFENSE_CODE")).distinct()
    known = known.withColumn("known", F.lit(True))
    joined = lookup_join(incidents.select("DISTRICT", "OFFENSE_CODE"), known, "OFFENSE_CODE", "left")
    agg = joined.groupBy(fill_constant("DISTRICT", MISSING_DISTRICT).alias("DISTRICT")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("known").isNull()).alias("unknown_code_rows"),
    )
    return agg.withColumn(
        "unknown_share_percent", F.bround(F.col("unknown_code_rows") * 100.0 / F.col("incidents"), 2)
    )


def repeated_rows(df: DataFrame) -> DataFrame:
    """Every distinct row that occurs more than once, with its ``copies``.

    A group-by over all columns with map-side combining, so a row repeated
    many times is reduced on each task before the shuffle.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def incident_totals(incidents: DataFrame) -> DataFrame:
    """All incident rows per district label, before any lookup."""
    return incidents.groupBy(fill_constant("DISTRICT", MISSING_DISTRICT).alias("DISTRICT")).agg(
        F.count(F.lit(1)).alias("incidents")
    )


def coordinate_quality(incidents: DataFrame) -> DataFrame:
    """One row: valid_rows, invalid_rows and rows (one aggregate)."""
    return incidents.agg(
        F.count_if(valid_coords()).alias("valid_rows"),
        F.count_if(invalid_coords()).alias("invalid_rows"),
        F.count(F.lit(1)).alias("rows"),
    )


def coordinate_pairs(incidents: DataFrame) -> DataFrame:
    """Rows per distinct (Lat, Long) pair; null is a value of its own."""
    return incidents.groupBy("Lat", "Long").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------- query functions
# Each takes the session and the folder holding the input tables.


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    session.configure(spark)
    return read_table(spark, base_dir, "incidents"), read_table(spark, base_dir, "offense_codes")


def district_crime_mart(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the mart and overwrite ``out_path`` with one sorted Parquet file.

    Returns the written result read back.  Without ``out_path`` the output
    goes below the shared working folder, to one place for each input folder.
    """
    incidents, codes = _inputs(spark, base_dir)
    out_path = out_path or session.work_path(spark, "district_crime_mart", hashlib.sha1(base_dir.encode()).hexdigest()[:16])
    mart = district_mart(incidents, codes)
    write_single_parquet(mart, out_path, sort_by=["DISTRICT"])
    return spark.read.parquet(out_path)


def district_crime_mart_from_csv(spark: SparkSession, incidents_csv: str, codes_csv: str, out_path: str) -> DataFrame:
    """Build the mart from the two CSV exports and overwrite ``out_path`` with it.

    All columns are stored as Parquet first, so a bad value stops the job even
    in a column that the mart doesn't use, and the text is parsed once.
    """
    session.configure(spark)
    stored = []
    for path, schema in ((incidents_csv, INCIDENTS_SCHEMA), (codes_csv, OFFENSE_CODES_SCHEMA)):
        folder = session.work_path(spark, "csv_rows", fresh=True)
        read_csv_strict(spark, path, schema).write.parquet(folder)
        stored.append(spark.read.schema(schema).parquet(folder))
    write_single_parquet(district_mart(*stored), out_path, sort_by=["DISTRICT"])
    return spark.read.parquet(out_path)


def offense_code_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One name and one crime type per offense code (greatest name wins)."""
    _, codes = _inputs(spark, base_dir)
    return offense_dictionary(codes)


def offense_code_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary audit: rows per code and their names, most repeated codes first."""
    _, codes = _inputs(spark, base_dir)
    return offense_duplicates(codes).orderBy(F.desc("rows"), F.asc("CODE"))


def missing_key_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary and incident rows without a code, name or district, and which they lack."""
    incidents, codes = _inputs(spark, base_dir)

    def lacking(rows: DataFrame, source: str, *columns: str) -> DataFrame:
        names = F.array_compact(F.array(*(F.when(F.col(c).isNull(), c) for c in sorted(columns))))
        return any_null_rows(rows, list(columns)).select(F.lit(source).alias("source"), "*", names.alias("missing"))

    entries = lacking(codes, "offense_codes", "CODE", "NAME").select("source", "CODE", "NAME", "missing")
    reports = lacking(incidents, "incidents", "DISTRICT", "OFFENSE_CODE").select(
        "source", F.col("OFFENSE_CODE").alias("CODE"), "INCIDENT_NUMBER", "DISTRICT", "missing"
    )
    return entries.unionByName(reports, allowMissingColumns=True).select(
        "source", "CODE", "NAME", "INCIDENT_NUMBER", "DISTRICT", "missing"
    )


MISSING_KEY_ROWS_SQL = """
SELECT 'offense_codes' AS source, CODE, NAME, NULL::VARCHAR AS INCIDENT_NUMBER, NULL::VARCHAR AS DISTRICT,
       list_filter([CASE WHEN CODE IS NULL THEN 'CODE' END, CASE WHEN NAME IS NULL THEN 'NAME' END], lambda x: x IS NOT NULL) AS missing
FROM offense_codes WHERE CODE IS NULL OR NAME IS NULL
UNION ALL
SELECT 'incidents', OFFENSE_CODE, NULL, INCIDENT_NUMBER, DISTRICT,
       list_filter([CASE WHEN DISTRICT IS NULL THEN 'DISTRICT' END, CASE WHEN OFFENSE_CODE IS NULL THEN 'OFFENSE_CODE' END], lambda x: x IS NOT NULL)
FROM incidents WHERE DISTRICT IS NULL OR OFFENSE_CODE IS NULL
"""


def incident_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Used incidents (known code) with district filled and crime type attached."""
    return enrich_incidents(*_inputs(spark, base_dir))


def district_incident_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """All incident rows per district label, before the dictionary lookup."""
    incidents, _ = _inputs(spark, base_dir)
    return incident_totals(incidents)


def district_unknown_code_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per district, incidents the mart drops for a null or unknown code."""
    return unknown_code_share(*_inputs(spark, base_dir))


def incident_repeated_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incident rows that occur more than once, with their number of copies."""
    incidents, _ = _inputs(spark, base_dir)
    return repeated_rows(incidents)


def district_monthly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Used incidents per district and calendar month."""
    return monthly_counts(enrich_incidents(*_inputs(spark, base_dir)))


def district_monthly_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower median of each district's monthly incident counts."""
    m = district_metrics(enrich_incidents(*_inputs(spark, base_dir)))
    return m.select("DISTRICT", "crimes_monthly")


# Lower median (element ceil(n/2) ascending) of monthly counts, in SQL over
# a named view; ``percentile_disc(0.5)`` picks exactly that element.
MONTHLY_MEDIAN_VIEW_SQL = """
SELECT DISTRICT,
       CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY month_crimes) AS BIGINT) AS crimes_monthly
FROM {view}
GROUP BY DISTRICT
ORDER BY DISTRICT
"""


def district_monthly_median_sql(
    spark: SparkSession, base_dir: str, view: str = "district_month_crimes"
) -> DataFrame:
    """The monthly median in SQL over a temporary view of monthly counts."""
    enriched = enrich_incidents(*_inputs(spark, base_dir))
    monthly_counts(enriched).withColumnRenamed("crimes", "month_crimes").createOrReplaceTempView(view)
    return spark.sql(MONTHLY_MEDIAN_VIEW_SQL.format(view=view))


def district_crime_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Used incidents per district and crime type."""
    return crime_type_counts(enrich_incidents(*_inputs(spark, base_dir)))


def district_top_crime_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each district's three most frequent crime types as one ordered text."""
    m = district_metrics(enrich_incidents(*_inputs(spark, base_dir)))
    return m.select("DISTRICT", "frequent_crime_types")


def district_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean valid coordinates per district, with the number of valid rows."""
    m = district_metrics(enrich_incidents(*_inputs(spark, base_dir)))
    return m.where(F.col("valid_rows") > 0).select("DISTRICT", "lat", "lng", "valid_rows")


def district_top10_crime_types(spark: SparkSession, base_dir: str, district: str = "C1") -> DataFrame:
    """The ten most frequent crime types of one district, ranked."""
    incidents, codes = _inputs(spark, base_dir)
    return district_top_types(incidents, codes, district, 10)


def incident_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls per incident column, beside the table's row count."""
    incidents, _ = _inputs(spark, base_dir)
    return null_counts(incidents).select("column_name", "null_count", "rows")


def invalid_coordinate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with valid coordinates, rows with missing or sentinel ones, and all rows."""
    incidents, _ = _inputs(spark, base_dir)
    return coordinate_quality(incidents)


def distinct_coordinate_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per distinct coordinate pair, sentinels and nulls included."""
    incidents, _ = _inputs(spark, base_dir)
    return coordinate_pairs(incidents)


def incident_distinct_profile_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct values and exact nulls per incident column."""
    incidents, _ = _inputs(spark, base_dir)
    return approx_distinct_counts(incidents).select("column_name", "approx_distinct", "exact_nulls")


# ------------------------------------------- expected results in DuckDB SQL
# DuckDB statements over views named like the input tables; the tests run
# them beside the Spark jobs and compare the results.

_DICTIONARY_SQL = """
dictionary AS (
    SELECT CODE, NAME,
           CASE WHEN strpos(NAME, ' -') > 0 THEN substr(NAME, 1, strpos(NAME, ' -') - 1)
                ELSE NAME END AS CRIME_TYPE
    FROM (SELECT CODE, max(NAME) AS NAME FROM offense_codes WHERE CODE IS NOT NULL GROUP BY CODE)
)"""

_ENRICHED_SQL = _DICTIONARY_SQL + """,
enriched AS (
    SELECT coalesce(i.DISTRICT, 'N/A') AS DISTRICT, i.YEAR, i.MONTH, i.OFFENSE_CODE,
           i.Lat, i.Long, d.CRIME_TYPE
    FROM incidents i JOIN dictionary d ON i.OFFENSE_CODE = d.CODE
)"""

OFFENSE_CODE_DICTIONARY_SQL = "WITH" + _DICTIONARY_SQL + " SELECT CODE, NAME, CRIME_TYPE FROM dictionary"

OFFENSE_CODE_DUPLICATES_SQL = """
SELECT CODE, count(*) AS rows,
       coalesce(list_sort(list(NAME) FILTER (WHERE NAME IS NOT NULL)), []) AS names
FROM offense_codes WHERE CODE IS NOT NULL GROUP BY CODE ORDER BY rows DESC, CODE
"""

INCIDENT_ENRICHED_SQL = "WITH" + _ENRICHED_SQL + " SELECT * FROM enriched"

DISTRICT_INCIDENT_TOTALS_SQL = """
SELECT coalesce(DISTRICT, 'N/A') AS DISTRICT, count(*) AS incidents FROM incidents GROUP BY 1
"""

DISTRICT_UNKNOWN_CODE_SHARE_SQL = """
SELECT coalesce(DISTRICT, 'N/A') AS DISTRICT, count(*) AS incidents,
       count(*) FILTER (WHERE OFFENSE_CODE IS NULL
                        OR OFFENSE_CODE NOT IN (SELECT CODE FROM offense_codes WHERE CODE IS NOT NULL))
           AS unknown_code_rows,
       round_even(100.0 * count(*) FILTER (WHERE OFFENSE_CODE IS NULL
                        OR OFFENSE_CODE NOT IN (SELECT CODE FROM offense_codes WHERE CODE IS NOT NULL))
                  / count(*), 2) AS unknown_share_percent
FROM incidents GROUP BY 1
"""

INCIDENT_REPEATED_ROWS_SQL = """
SELECT *, count(*) AS copies FROM incidents GROUP BY ALL HAVING count(*) > 1
"""

DISTRICT_MONTHLY_COUNTS_SQL = "WITH" + _ENRICHED_SQL + """
SELECT DISTRICT, YEAR, MONTH, count(*) AS crimes FROM enriched GROUP BY DISTRICT, YEAR, MONTH
"""

_MONTHLY_MEDIAN_SQL = _ENRICHED_SQL + """,
monthly AS (SELECT DISTRICT, YEAR, MONTH, count(*) AS n FROM enriched GROUP BY ALL),
median AS (SELECT DISTRICT, CAST(quantile_disc(n, 0.5) AS BIGINT) AS crimes_monthly
           FROM monthly GROUP BY DISTRICT)"""

DISTRICT_MONTHLY_MEDIAN_SQL = "WITH" + _MONTHLY_MEDIAN_SQL + " SELECT * FROM median"

DISTRICT_MONTHLY_MEDIAN_SQL_SQL = "WITH" + _MONTHLY_MEDIAN_SQL + " SELECT * FROM median ORDER BY DISTRICT"

DISTRICT_CRIME_TYPE_COUNTS_SQL = "WITH" + _ENRICHED_SQL + """
SELECT DISTRICT, CRIME_TYPE, count(*) AS crimes FROM enriched GROUP BY DISTRICT, CRIME_TYPE
"""

_TOP_TYPES_CTES = """
type_counts AS (
    SELECT DISTRICT, CRIME_TYPE, count(*) AS n FROM enriched
    WHERE CRIME_TYPE IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY DISTRICT ORDER BY n DESC, CRIME_TYPE) AS rk
    FROM type_counts
),
top_types AS (
    SELECT d.DISTRICT,
           coalesce(string_agg(r.CRIME_TYPE, ', ' ORDER BY r.rk), '') AS frequent_crime_types
    FROM (SELECT DISTINCT DISTRICT FROM enriched) d
    LEFT JOIN ranked r ON r.DISTRICT = d.DISTRICT AND r.rk <= 3
    GROUP BY d.DISTRICT
)"""

DISTRICT_TOP_CRIME_TYPES_SQL = "WITH" + _ENRICHED_SQL + "," + _TOP_TYPES_CTES + " SELECT * FROM top_types"

_CENTROIDS_SQL = """
centroids AS (
    SELECT DISTRICT, avg(Lat) AS lat, avg(Long) AS lng, count(*) AS valid_rows
    FROM enriched
    WHERE Lat IS NOT NULL AND Long IS NOT NULL AND Lat <> -1 AND Long <> -1
    GROUP BY DISTRICT
)"""

DISTRICT_CENTROIDS_SQL = "WITH" + _ENRICHED_SQL + "," + _CENTROIDS_SQL + " SELECT * FROM centroids"

DISTRICT_CRIME_MART_SQL = "WITH" + _MONTHLY_MEDIAN_SQL + "," + _TOP_TYPES_CTES + "," + _CENTROIDS_SQL + """,
totals AS (SELECT DISTRICT, count(*) AS crimes_total FROM enriched GROUP BY DISTRICT)
SELECT t.DISTRICT, t.crimes_total, m.crimes_monthly, tt.frequent_crime_types, c.lat, c.lng
FROM totals t
JOIN median m USING (DISTRICT)
JOIN top_types tt USING (DISTRICT)
JOIN centroids c USING (DISTRICT)
ORDER BY t.DISTRICT
"""

DISTRICT_TOP10_CRIME_TYPES_SQL = "WITH" + _ENRICHED_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, CRIME_TYPE) AS INTEGER) AS rank,
       CRIME_TYPE, count(*) AS crimes
FROM enriched WHERE DISTRICT = 'C1' AND CRIME_TYPE IS NOT NULL
GROUP BY CRIME_TYPE ORDER BY rank LIMIT 10
"""

INCIDENT_NULL_COUNTS_SQL = """
SELECT column_name, null_count, rows FROM (
    UNPIVOT (SELECT {counts}, count(*) AS rows FROM incidents)
    ON {names} INTO NAME column_name VALUE null_count
)
""".format(
    counts=", ".join(
        f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS \"{c}\""
        for c in (
            "INCIDENT_NUMBER", "OFFENSE_CODE", "DISTRICT", "REPORTING_AREA", "SHOOTING",
            "OCCURRED_ON_DATE", "YEAR", "MONTH", "DAY_OF_WEEK", "HOUR", "UCR_PART", "STREET",
            "Lat", "Long",
        )
    ),
    names=", ".join(
        f"\"{c}\""
        for c in (
            "INCIDENT_NUMBER", "OFFENSE_CODE", "DISTRICT", "REPORTING_AREA", "SHOOTING",
            "OCCURRED_ON_DATE", "YEAR", "MONTH", "DAY_OF_WEEK", "HOUR", "UCR_PART", "STREET",
            "Lat", "Long",
        )
    ),
)

INVALID_COORDINATE_COUNT_SQL = """
SELECT count(*) FILTER (WHERE Lat IS NOT NULL AND Long IS NOT NULL AND Lat <> -1 AND Long <> -1)
           AS valid_rows,
       count(*) FILTER (WHERE Lat IS NULL OR Long IS NULL OR (Lat = -1 AND Long = -1))
           AS invalid_rows,
       count(*) AS rows
FROM incidents
"""

DISTINCT_COORDINATE_PAIRS_SQL = """
SELECT Lat, Long, count(*) AS rows FROM incidents GROUP BY Lat, Long
"""
