"""Crime patterns over time and place, from the mart's inputs.

*Trend*: each crime type's latest twelve months against the twelve before, per
district.  *Near repeats*: how many incidents follow an earlier one of the same
type close by and shortly before, which shows where prevention would help.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewater import session
from tidewater.operators.joins import lookup_join
from tidewater.plans.mart import _ENRICHED_SQL, enrich_incidents, monthly_type_cells, offense_dictionary, valid_coords
from tidewater.sources.tables import read_table

EARTH_METRES = 6_371_000.0
DAY_MICROS = 86_400_000_000


def crime_trend(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Used incidents per (DISTRICT, CRIME_TYPE) in the latest twelve months and
    the twelve before, and the change in percent (null without earlier ones).

    The latest month is that of the whole table.  Facts are reduced to monthly
    cells first; everything else works on those.
    """
    month = F.col("YEAR") * 12 + F.col("MONTH")
    cells = monthly_type_cells(enrich_incidents(incidents, codes)).select("DISTRICT", "CRIME_TYPE", month.alias("month"), "n")
    age = cells.select(F.max("month")).scalar() - F.col("month")
    counted = (
        cells.withColumn("age", age)
        .where("age < 24")
        .groupBy("DISTRICT", "CRIME_TYPE")
        .agg(
            F.sum(F.when(F.col("age") < 12, F.col("n")).otherwise(0)).alias("crimes_recent"),
            F.sum(F.when(F.col("age") >= 12, F.col("n")).otherwise(0)).alias("crimes_before"),
        )
    )
    change = F.try_divide(100.0 * (F.col("crimes_recent") - F.col("crimes_before")), F.col("crimes_before"))
    return counted.withColumn("change_percent", change)


def _cube(side: float) -> Column:
    """The cube of ``side`` metres around a point ``x``, ``y``, ``z``."""
    return F.xxhash64(*(F.floor(F.col(c) / side) for c in "xyz"))


def forecast(incidents: DataFrame, codes: DataFrame, seasons: int = 3) -> DataFrame:
    """Used incidents per DISTRICT and month: the latest twelve months, foretold from
    those before them, and the twelve after them, foretold from all.

    A district's level is its mean over the last twelve known months.  The
    season comes from all districts together, over up to ``seasons`` whole years,
    because a single district's months vary too much by chance.  Returns ``month``
    (its first day), ``actual`` (null for coming months) and ``expected``.
    """
    spark = incidents.sparkSession
    path = session.work_path(spark, "district_months", fresh=True)
    month = F.col("YEAR") * 12 + F.col("MONTH") - 1
    used = monthly_type_cells(enrich_incidents(incidents, codes)).groupBy("DISTRICT", month.alias("m")).agg(F.sum("n").alias("n"))
    used.write.parquet(path)
    cells = spark.read.schema("DISTRICT string, m int, n bigint").parquet(path)
    ends = cells.agg(F.min("m").alias("first"), F.max("m").alias("last")).first()
    out = []
    for known in (() if ends["last"] is None else (ends["last"] - 12, ends["last"])):
        months = known - ends["first"] + 1
        level = cells.where((F.col("m") <= known) & (F.col("m") > known - 12)).groupBy("DISTRICT").agg((F.sum("n") / max(1, min(months, 12))).alias("level"))
        years = min(seasons, months // 12)
        past = cells.where((F.col("m") <= known) & (F.col("m") > known - 12 * years))
        # Shares of the year by calendar month, times twelve; 1 without a whole year.
        by_month = past.groupBy((F.col("m") % 12).alias("calendar")).agg(F.sum("n").alias("held"))
        season = by_month.select("calendar", (F.col("held") * 12 / past.select(F.sum("n")).scalar()).alias("season"))
        ahead = cells.select("DISTRICT").distinct().withColumn("m", F.explode(F.sequence(F.lit(known + 1), F.lit(known + 12))))
        expected = F.coalesce("level", F.lit(0.0)) * F.coalesce("season", F.lit(0.0 if years > 0 else 1.0))
        out.append(
            ahead.join(level, "DISTRICT", "left")
            .join(season.withColumnRenamed("calendar", "c"), F.col("m") % 12 == F.col("c"), "left")
            .join(cells, ["DISTRICT", "m"], "left")
            .select(
                "DISTRICT",
                F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)).alias("month"),
                F.when(F.col("m") <= ends["last"], F.coalesce("n", F.lit(0))).cast("bigint").alias("actual"),
                expected.alias("expected"),
            )
        )
    return out[0].union(out[1]) if out else spark.createDataFrame([], "DISTRICT string, month date, actual bigint, expected double")


def located_incidents(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Incidents with a known type and place, once each: number, type, time in microseconds, ``Lat``, ``Long``."""
    dictionary = offense_dictionary(codes).select(F.col("CODE").alias("OFFENSE_CODE"), "CRIME_TYPE")
    return (
        lookup_join(incidents.where(valid_coords()), dictionary, "OFFENSE_CODE")
        .where("CRIME_TYPE is not null")
        .select("INCIDENT_NUMBER", "CRIME_TYPE", F.unix_micros(F.col("OCCURRED_ON_DATE").cast("timestamp")).alias("at"), "Lat", "Long")
        .distinct()
    )


def hotspots(incidents: DataFrame, codes: DataFrame, cells_per_degree: int = 200) -> DataFrame:
    """Getis-Ord score of each crime type in every cell that has some of it nearby.

    The map is every cell with an incident of any type; a cell's block is the
    cell and those of its eight neighbours on the map.  The score says by how many
    standard deviations the block has more incidents of the type than as many
    cells drawn at random.  It is null where all cells are alike or the block is
    the whole map.  Incidents are first added up by type and cell.
    """
    cell = {f"{a}_cell": F.floor(F.col(c) * cells_per_degree) for a, c in (("lat", "Lat"), ("lng", "Long"))}
    path = session.work_path(incidents.sparkSession, "crime_cells", fresh=True)
    located_incidents(incidents, codes).withColumns(cell).groupBy("CRIME_TYPE", *cell).agg(F.count("*").alias("x")).write.parquet(path)
    counts = incidents.sparkSession.read.schema("CRIME_TYPE string, lat_cell bigint, lng_cell bigint, x bigint").parquet(path)
    around = F.array(*(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)))

    def spread(cells: DataFrame) -> DataFrame:
        """Each row once for every cell whose block holds it."""
        moved = cells.withColumn("to", F.explode(around)).withColumn("to_self", (F.col("to.a") == 0) & (F.col("to.b") == 0))
        return moved.withColumns({"lat_cell": F.col("lat_cell") + F.col("to.a"), "lng_cell": F.col("lng_cell") + F.col("to.b")}).drop("to")

    on_map = counts.select(*cell).distinct()
    blocks = spread(on_map).groupBy(*cell).agg(F.count("*").alias("k")).join(on_map, [*cell])
    types = counts.groupBy("CRIME_TYPE").agg(F.sum("x").alias("t"), F.sum(F.col("x") * F.col("x")).alias("q"))
    near = spread(counts).groupBy("CRIME_TYPE", *cell).agg(F.sum("x").alias("b"), F.sum(F.when(F.col("to_self"), F.col("x"))).alias("x"))
    n = on_map.select(F.count("*")).scalar()
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    varied = (wide("n") * wide("q") - wide("t") * wide("t")).cast("double") * F.col("k") * (F.col("n") - F.col("k"))
    root = F.sqrt(F.try_divide(varied, F.col("n") - 1))
    above = (F.col("b") * F.col("n") - F.col("k") * F.col("t")).cast("double")
    return (
        near.join(blocks, [*cell]).join(types, "CRIME_TYPE").withColumn("n", n)
        .select("CRIME_TYPE", *cell, F.coalesce("x", F.lit(0)).cast("bigint").alias("incidents"), F.col("b").alias("block_incidents"), F.try_divide(above, root).alias("score"))
    )


def near_repeats(incidents: DataFrame, codes: DataFrame, metres: float = 200.0, days: int = 14) -> DataFrame:
    """Per crime type: incidents, those that are near repeats, and their share.

    An incident is a near repeat if one with another number and the same type
    happened at most ``metres`` away in the ``days`` before it.  Incidents
    without valid coordinates or crime type are left out.

    Points lie in cubes so small that all of a cube are near each other: there
    the latest earlier incident settles a row without comparing distances,
    however many share a spot.  Only rows without one, a few per cube and
    period, are compared with their surroundings.
    """
    lat, lng = F.radians("Lat"), F.radians("Long")
    found = (
        located_incidents(incidents, codes)
        .withColumns(
            {
                "x": EARTH_METRES * F.cos(lat) * F.cos(lng),
                "y": EARTH_METRES * F.cos(lat) * F.sin(lng),
                "z": EARTH_METRES * F.sin(lat),
            }
        )
        # The diagonal of a cube stays just below the distance.
        .withColumn("cube", _cube(metres * 0.57))
    )
    span = days * DAY_MICROS
    moments = found.groupBy("CRIME_TYPE", "cube", "at").agg(
        F.min("INCIDENT_NUMBER").alias("low"), F.max("INCIDENT_NUMBER").alias("high")
    )
    earlier = moments.selectExpr(
        "CRIME_TYPE",
        "cube",
        "at",
        "lag(struct(at, low, high)) over (partition by CRIME_TYPE, cube order by at) as before",
    )
    number = F.col("INCIDENT_NUMBER")
    settled = (F.col("at") - F.col("before.at") <= span) & ((F.col("before.low") != number) | (F.col("before.high") != number))
    path = session.work_path(incidents.sparkSession, "near_repeats", fresh=True)
    found.join(earlier, ["CRIME_TYPE", "cube", "at"]).select(
        *found.columns, F.coalesce(settled, F.lit(False)).alias("settled")
    ).write.parquet(path)
    stored = incidents.sparkSession.read.parquet(path)

    # The surroundings: wide cubes, of which a row asks each that its sphere may touch.
    wide = 4 * metres
    period = F.floor(F.col("at") / span)
    asking = stored.where("not settled").withColumn("period", period)
    for c in "xyz":
        low, high = (F.floor((F.col(c) + d) / wide) for d in (-metres, metres))
        asking = asking.withColumn(f"c{c}", F.explode(F.sequence(low, high)))
    asking = asking.withColumn("area", F.xxhash64("cx", "cy", "cz")).select(
        "CRIME_TYPE", "INCIDENT_NUMBER", "at", "Lat", "Long", "area", "period"
    )
    others = (
        stored.withColumn("area", _cube(wide))
        .groupBy(F.col("CRIME_TYPE").alias("type"), F.col("area").alias("its_area"), F.col("at").alias("then"), F.col("Lat").alias("lat2"), F.col("Long").alias("lng2"))
        .agg(F.min("INCIDENT_NUMBER").alias("low"), F.max("INCIDENT_NUMBER").alias("high"))
        .withColumn("its_period", F.explode(F.array(F.floor(F.col("then") / span), F.floor(F.col("then") / span) + 1)))
    )
    half = F.pow(F.sin((F.radians("lat2") - lat) / 2), 2) + F.cos(lat) * F.cos(F.radians("lat2")) * F.pow(
        F.sin((F.radians("lng2") - lng) / 2), 2
    )
    near = (
        (F.col("CRIME_TYPE") == F.col("type"))
        & (F.col("area") == F.col("its_area"))
        & (F.col("period") == F.col("its_period"))
        & (F.col("then") < F.col("at"))
        & (F.col("at") - F.col("then") <= span)
        & ((F.col("low") != number) | (F.col("high") != number))
        & (2 * EARTH_METRES * F.asin(F.sqrt(half)) <= metres)
    )
    matched = asking.join(others, near, "left_semi").select("CRIME_TYPE", "INCIDENT_NUMBER", "at", "Lat", "Long").distinct()
    repeats = matched.groupBy("CRIME_TYPE").agg(F.count("*").alias("matched"))
    return (
        stored.groupBy("CRIME_TYPE")
        .agg(F.count("*").alias("incidents"), F.count_if("settled").alias("settled"))
        .join(repeats, "CRIME_TYPE", "left")
        .withColumn("near_repeats", F.col("settled") + F.coalesce("matched", F.lit(0)))
        .select("CRIME_TYPE", "incidents", "near_repeats", (100.0 * F.col("near_repeats") / F.col("incidents")).alias("near_repeat_percent"))
    )


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    session.configure(spark)
    return read_table(spark, base_dir, "incidents"), read_table(spark, base_dir, "offense_codes")


def district_crime_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-on-year change of each crime type in each district."""
    return crime_trend(*_inputs(spark, base_dir))


def incident_near_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each crime type's incidents that follow one close by within two weeks."""
    return near_repeats(*_inputs(spark, base_dir))


def district_crime_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected incidents of each district, month by month, with the latest year as a test."""
    return forecast(*_inputs(spark, base_dir))


def crime_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each crime type is more frequent than chance would give, on a map of small cells."""
    return hotspots(*_inputs(spark, base_dir))


# ------------------------------------------- expected results in DuckDB SQL

DISTRICT_CRIME_TREND_SQL = "WITH" + _ENRICHED_SQL + """,
aged AS (SELECT *, max(YEAR * 12 + MONTH) OVER () - (YEAR * 12 + MONTH) AS age FROM enriched),
counted AS (
    SELECT DISTRICT, CRIME_TYPE, count(*) FILTER (WHERE age < 12) AS crimes_recent,
           count(*) FILTER (WHERE age >= 12) AS crimes_before
    FROM aged WHERE age < 24 GROUP BY ALL
)
SELECT *, 100.0 * (crimes_recent - crimes_before) / nullif(crimes_before, 0)::DOUBLE AS change_percent FROM counted
"""

INCIDENT_NEAR_REPEATS_SQL = "WITH" + _ENRICHED_SQL.split(",\nenriched")[0] + """,
found AS (
    SELECT DISTINCT INCIDENT_NUMBER AS id, CRIME_TYPE, OCCURRED_ON_DATE AS t, Lat, Long
    FROM incidents i JOIN dictionary d ON i.OFFENSE_CODE = d.CODE
    WHERE CRIME_TYPE IS NOT NULL AND Lat <> -1 AND Long <> -1
),
judged AS (
    SELECT CRIME_TYPE, EXISTS (
        SELECT 1 FROM found b
        WHERE b.CRIME_TYPE = a.CRIME_TYPE AND b.id <> a.id AND b.t < a.t AND b.t >= a.t - INTERVAL 336 HOUR
          AND 2 * 6371000 * asin(sqrt(pow(sin(radians(b.Lat - a.Lat) / 2), 2)
              + cos(radians(a.Lat)) * cos(radians(b.Lat)) * pow(sin(radians(b.Long - a.Long) / 2), 2))) <= 200
    ) AS near
    FROM found a
)
SELECT CRIME_TYPE, count(*) AS incidents, count(*) FILTER (WHERE near) AS near_repeats,
       100.0 * count(*) FILTER (WHERE near) / count(*)::DOUBLE AS near_repeat_percent
FROM judged GROUP BY CRIME_TYPE
"""

CRIME_HOTSPOTS_SQL = INCIDENT_NEAR_REPEATS_SQL.split(",\njudged")[0] + """,
counted AS (
    SELECT CRIME_TYPE, floor(Lat * 200)::BIGINT AS lat_cell, floor(Long * 200)::BIGINT AS lng_cell, count(*) AS x FROM found GROUP BY ALL
),
map AS (SELECT DISTINCT lat_cell, lng_cell FROM counted),
blocks AS (
    SELECT a.lat_cell, a.lng_cell, count(*) AS k, (SELECT count(*) FROM map) AS n
    FROM map a JOIN map b ON abs(a.lat_cell - b.lat_cell) <= 1 AND abs(a.lng_cell - b.lng_cell) <= 1 GROUP BY ALL
),
near AS (
    SELECT c.CRIME_TYPE, m.lat_cell, m.lng_cell, sum(x)::BIGINT AS b,
           coalesce(sum(x) FILTER (WHERE m.lat_cell = c.lat_cell AND m.lng_cell = c.lng_cell), 0)::BIGINT AS x
    FROM map m JOIN counted c ON abs(m.lat_cell - c.lat_cell) <= 1 AND abs(m.lng_cell - c.lng_cell) <= 1 GROUP BY ALL
),
types AS (SELECT CRIME_TYPE, sum(x) AS t, sum(x * x) AS q FROM counted GROUP BY ALL)
SELECT CRIME_TYPE, lat_cell, lng_cell, x AS incidents, b AS block_incidents,
       (b * n - k * t)::DOUBLE / nullif(sqrt((n * q - t * t)::DOUBLE * k * (n - k) / nullif(n - 1, 0)), 0) AS score
FROM near JOIN blocks USING (lat_cell, lng_cell) JOIN types USING (CRIME_TYPE)
"""
