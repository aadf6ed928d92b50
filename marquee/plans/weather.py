"""Weather-reading jobs: per-station maxima, extremes, monthly summaries,
daily ranges, quality reports and the typed-readings loader.

A station reports at most one calendar year of days, so a station's rows
are bounded; jobs that need several groupings per station hash-partition the
readings by station once and let every later aggregate reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.summaries import max_by_key, readings_of_kind, top_k
from marquee.plans.common import load, run_dir
from marquee.sources.sinks import write_table

KEY = ["station_id", "day", "kind"]


def _readings(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return load(spark, data_dir, "weather_readings", *cols)


def _day(col: str = "day"):
    """Parse ``yyyyMMdd`` into a date; NULL when it does not parse."""
    return F.try_to_timestamp(F.col(col), F.lit("yyyyMMdd")).cast("date")


def station_maximum(spark: SparkSession, data_dir: str, kind: str = "PRCP",
                    out_dir: str | None = None) -> DataFrame:
    """Write and return the largest non-null value of one element kind per station, by station."""
    folder = run_dir(spark, "station_maximum", out_dir)
    readings = readings_of_kind(_readings(spark, data_dir, "station_id", "kind", "value"), kind)
    write_table(max_by_key(readings, "station_id", "value").orderBy("station_id"), f"{folder}/maxima")
    return spark.read.parquet(f"{folder}/maxima").orderBy("station_id")


STATION_MAXIMUM_SQL = """
SELECT station_id, max(value) AS max_value FROM weather_readings
WHERE kind = 'PRCP' AND value IS NOT NULL GROUP BY station_id ORDER BY station_id
"""


def station_precip_leaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k stations with the largest single PRCP reading; ties to the larger id."""
    readings = readings_of_kind(_readings(spark, data_dir, "station_id", "kind", "value"), "PRCP")
    maxima = max_by_key(readings, "station_id", "value")
    return top_k(maxima, [F.col("max_value").desc(), F.col("station_id").desc()], k)


STATION_PRECIP_LEADERS_SQL = """
SELECT station_id, max(value) AS max_value FROM weather_readings
WHERE kind = 'PRCP' AND value IS NOT NULL GROUP BY station_id
ORDER BY max_value DESC, station_id DESC LIMIT 10
"""


def station_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and distinct days with a value per (station, kind)."""
    return (_readings(spark, data_dir, "station_id", "day", "kind", "value")
            .where(F.col("value").isNotNull())
            .groupBy("station_id", "kind")
            .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.count_distinct("day").alias("days")))


STATION_EXTREMES_SQL = """
SELECT station_id, kind, min(value) AS min_value, max(value) AS max_value,
       count(DISTINCT day)::BIGINT AS days
FROM weather_readings WHERE value IS NOT NULL GROUP BY station_id, kind
"""


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that passed quality checks, one row per key, partitioned by station."""
    return (_readings(spark, data_dir, "station_id", "day", "kind", "value", "q_flag")
            .where(F.col("q_flag").isNull() & F.col("value").isNotNull())
            .repartition("station_id")
            .dropDuplicates(KEY))


def station_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days, min, max and mean of quality-checked values per station, month and kind."""
    month = F.trunc(_day(), "month").alias("month")
    return (_checked(spark, data_dir)
            .groupBy("station_id", month, "kind")
            .agg(F.count(F.lit(1)).alias("days"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value"), F.avg("value").alias("mean_value")))


STATION_MONTHLY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT station_id, day, kind, value FROM weather_readings
           WHERE q_flag IS NULL AND value IS NOT NULL)
SELECT station_id, date_trunc('month', strptime(day, '%Y%m%d'))::DATE AS month, kind,
       count(*)::BIGINT AS days, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value
FROM d GROUP BY 1, 2, 3
"""


def daily_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """TMAX, TMIN and their spread per station and day where both passed checks."""
    kind = F.col("kind")
    rows = (_readings(spark, data_dir, "station_id", "day", "kind", "value", "q_flag")
            .where(F.col("q_flag").isNull() & F.col("value").isNotNull()
                   & kind.isin("TMAX", "TMIN")))
    per_day = (rows.groupBy("station_id", "day")
               .agg(F.max(F.when(kind == "TMAX", F.col("value"))).alias("tmax"),
                    F.max(F.when(kind == "TMIN", F.col("value"))).alias("tmin"))
               .where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull()))
    return per_day.select("station_id", _day().alias("day"), "tmax", "tmin",
                          (F.col("tmax") - F.col("tmin")).alias("spread"))


DAILY_TEMPERATURE_RANGE_SQL = """
SELECT station_id, strptime(day, '%Y%m%d')::DATE AS day,
       max(value) FILTER (WHERE kind = 'TMAX') AS tmax,
       max(value) FILTER (WHERE kind = 'TMIN') AS tmin,
       max(value) FILTER (WHERE kind = 'TMAX') - max(value) FILTER (WHERE kind = 'TMIN') AS spread
FROM weather_readings WHERE q_flag IS NULL AND value IS NOT NULL AND kind IN ('TMAX', 'TMIN')
GROUP BY station_id, day
HAVING count(*) FILTER (WHERE kind = 'TMAX') > 0 AND count(*) FILTER (WHERE kind = 'TMIN') > 0
"""


def wettest_day_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest quality-checked PRCP value per station and the earliest day it occurs."""
    rows = (readings_of_kind(_readings(spark, data_dir, "station_id", "day", "kind", "value",
                                       "q_flag"), "PRCP")
            .where(F.col("q_flag").isNull() & F.col("value").isNotNull()))
    # Largest value first, then the earliest day (the largest negated day number).
    best = F.max(F.struct(F.col("value"), F.negative(F.unix_date(_day())).alias("neg")))
    return (rows.groupBy("station_id").agg(best.alias("b"))
            .select("station_id", F.date_from_unix_date(F.negative("b.neg")).alias("day"),
                    F.col("b.value").alias("value")))


WETTEST_DAY_PER_STATION_SQL = """
SELECT station_id, strptime(min(day) FILTER (WHERE value = mx), '%Y%m%d')::DATE AS day,
       max(mx) AS value
FROM (SELECT station_id, day, value, max(value) OVER (PARTITION BY station_id) AS mx
      FROM weather_readings WHERE kind = 'PRCP' AND q_flag IS NULL AND value IS NOT NULL)
GROUP BY station_id
"""


def readings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, repeats, null values, flagged values, distinct days and kinds per station."""
    rows = (_readings(spark, data_dir, "station_id", "day", "kind", "value", "q_flag")
            .repartition("station_id"))
    return (rows.groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 (F.count(F.lit(1)) - F.count_distinct("day", "kind")).alias("repeated"),
                 F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
                 F.count("q_flag").alias("flagged"),
                 F.count_distinct("day").alias("days"),
                 F.count_distinct("kind").alias("kinds")))


READINGS_QUALITY_REPORT_SQL = """
SELECT station_id, count(*)::BIGINT AS n_rows,
       (count(*) - count(DISTINCT (day, kind)))::BIGINT AS repeated,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_values,
       count(q_flag)::BIGINT AS flagged, count(DISTINCT day)::BIGINT AS days,
       count(DISTINCT kind)::BIGINT AS kinds
FROM weather_readings GROUP BY station_id
"""


def load_weather_readings(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Type readings as ``(station_id, day date, kind, value, q_flag)``, one row per key.

    Rows whose day does not parse or whose value is null go to a quarantine
    with a reason; flagged rows are kept and keep their ``q_flag``.
    """
    folder = run_dir(spark, "load_weather_readings", out_dir)
    raw = _readings(spark, data_dir).withColumn("parsed_day", _day())
    reason = (F.when(F.col("parsed_day").isNull(), F.lit("unparsable day"))
              .when(F.col("value").isNull(), F.lit("null value")))
    tagged = raw.withColumn("reason", reason)
    write_table(tagged.where(F.col("reason").isNotNull()).drop("parsed_day"), f"{folder}/quarantine")
    typed = (tagged.where(F.col("reason").isNull())
             .select("station_id", F.col("parsed_day").alias("day"), "kind", "value", "q_flag")
             .dropDuplicates(["station_id", "day", "kind"]))
    write_table(typed, f"{folder}/readings")
    return spark.read.parquet(f"{folder}/readings")


LOAD_WEATHER_READINGS_SQL = """
SELECT DISTINCT station_id, try_strptime(day, '%Y%m%d')::DATE AS day, kind, value, q_flag
FROM weather_readings WHERE try_strptime(day, '%Y%m%d') IS NOT NULL AND value IS NOT NULL
"""


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(station_id, first_day, last_day, days)``: every longest run of days known to be without precipitation.

    A day counts when an unflagged PRCP reading is 0; a day without one ends the
    run. The days of a run have the same distance from their place in the
    station's list of dry days, and a station has at most one row a day, so no
    task holds more than a station's calendar.
    """
    dry = (readings_of_kind(_readings(spark, data_dir, "station_id", "day", "kind", "value", "q_flag"), "PRCP")
           .where((F.col("value") == 0) & F.col("q_flag").isNull())
           .select("station_id", _day().alias("day")).where(F.col("day").isNotNull()).distinct())
    place = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    return (dry.withColumn("run", F.unix_date("day") - place).groupBy("station_id", "run")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days"))
            .drop("run"))


DRY_SPELLS_SQL = """
WITH d AS (SELECT DISTINCT station_id, TRY_STRPTIME(day, '%Y%m%d')::DATE AS day FROM weather_readings
           WHERE kind = 'PRCP' AND value = 0 AND q_flag IS NULL AND regexp_full_match(day, '[0-9]{8}')),
o AS (SELECT station_id, day, CASE WHEN day - lag(day) OVER w = 1 THEN 0 ELSE 1 END AS opens
      FROM d WHERE day IS NOT NULL WINDOW w AS (PARTITION BY station_id ORDER BY day)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY station_id ORDER BY day) AS spell FROM o)
SELECT station_id, min(day) AS first_day, max(day) AS last_day, count(*)::BIGINT AS days
FROM s GROUP BY station_id, spell
"""


def suspicious_readings(spark: SparkSession, data_dir: str, kinds: tuple[str, ...] = ("TMAX", "TMIN", "TAVG"),
                        factor: float = 5, min_readings: int = 10) -> DataFrame:
    """``(station_id, day, kind, value, usual, spread)``: unflagged readings far from the station's month.

    ``usual`` is the median of a station's values of one kind in one month, and
    ``spread`` the median distance from it; neither is moved by the few wrong
    readings they are to find. A group is a month long, so it fits a task.
    """
    day = _day().alias("day")
    rows = (_readings(spark, data_dir, "station_id", "day", "kind", "value", "q_flag")
            .where(F.col("kind").isin(*kinds) & F.col("value").isNotNull() & F.col("q_flag").isNull())
            .select("station_id", day, "kind", "value").where(F.col("day").isNotNull()))
    # Partitioned once: dropping copies and both medians need a month's rows together.
    group = ["station_id", "kind", "month"]
    month = Window.partitionBy(*group)
    return (rows.withColumn("month", F.trunc("day", "month")).repartition(*group).dropDuplicates()
            .withColumn("usual", F.median("value").over(month))
            .withColumn("spread", F.median(F.abs(F.col("value") - F.col("usual"))).over(month))
            .withColumn("readings", F.count(F.lit(1)).over(month))
            .where((F.col("readings") >= min_readings)
                   & (F.abs(F.col("value") - F.col("usual")) > factor * F.col("spread")))
            .drop("readings", "month"))


SUSPICIOUS_READINGS_SQL = """
WITH d AS (SELECT DISTINCT station_id, TRY_STRPTIME(day, '%Y%m%d')::DATE AS day, kind, value FROM weather_readings
           WHERE kind IN ('TMAX', 'TMIN', 'TAVG') AND value IS NOT NULL AND q_flag IS NULL
             AND regexp_full_match(day, '[0-9]{8}')),
u AS (SELECT station_id, kind, date_trunc('month', day) AS month, median(value) AS usual, count(*) AS readings
      FROM d WHERE day IS NOT NULL GROUP BY ALL),
j AS (SELECT d.*, u.* EXCLUDE (station_id, kind) FROM d JOIN u
      ON d.station_id = u.station_id AND d.kind = u.kind AND date_trunc('month', d.day) = u.month),
s AS (SELECT station_id, kind, month, median(abs(value - usual)) AS spread FROM j GROUP BY ALL)
SELECT j.station_id, j.day, j.kind, j.value, j.usual, s.spread FROM j JOIN s USING (station_id, kind, month)
WHERE readings >= 10 AND abs(value - usual) > 5 * spread
"""
