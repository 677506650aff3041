"""Weather station analyses over raw text observations.

Observations arrive with every field as text. A reading counts when its element
matches and its value is an optional sign and digits; the value is tenths of a
degree Celsius and is reported in degrees Fahrenheit. Per-station extremes are
grouped aggregates (partial per task, then final), so a station with a very large
share of rows is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from emberline.functions.columns import (
    format_label,
    parse_int_text,
    parse_yyyymmdd,
    round_half_up,
    tenths_celsius_to_fahrenheit,
)
from emberline.session import fresh_dir, path_exists
from emberline.sources.files import scan_csv_untyped
from emberline.sources.tables import WEATHER_FIELDS, load_table


def _element_matches(element: str, match: str) -> Column:
    if match == "exact":
        return F.col("element") == F.lit(element)
    if match == "contains":
        return F.col("element").contains(element)
    raise ValueError("match must be 'exact' or 'contains'")


def temperature_readings(obs: DataFrame, element: str, match: str = "exact") -> DataFrame:
    """``(station_id, temp_f)`` for rows of ``element`` whose value is a valid integer."""
    value = parse_int_text("value", data_type="double")
    return (
        obs.where(_element_matches(element, match))
        .select("station_id", value.alias("_v"))
        .where(F.col("_v").isNotNull())
        .select("station_id", tenths_celsius_to_fahrenheit("_v").alias("temp_f"))
    )


def station_min_temperature(obs: DataFrame, match: str = "exact") -> DataFrame:
    """Lowest ``TMIN`` reading per station in °F (unrounded)."""
    return temperature_readings(obs, "TMIN", match).groupBy("station_id").agg(F.min("temp_f").alias("min_temp_f"))


def station_max_temperature(obs: DataFrame, match: str = "exact") -> DataFrame:
    """Highest ``TMAX`` reading per station in °F (unrounded)."""
    return temperature_readings(obs, "TMAX", match).groupBy("station_id").agg(F.max("temp_f").alias("max_temp_f"))


_VALID_VALUE_SQL = "regexp_full_match(trim(value), '[+-]?[0-9]+')"
_TEMP_F_SQL = "TRY_CAST(trim(value) AS DOUBLE) * 0.1 * 1.8 + 32"

STATION_MIN_TEMPERATURE_SQL = f"""
SELECT station_id, min({_TEMP_F_SQL}) AS min_temp_f FROM weather_obs
WHERE element = 'TMIN' AND {_VALID_VALUE_SQL} GROUP BY station_id
"""

STATION_MAX_TEMPERATURE_SQL = f"""
SELECT station_id, max({_TEMP_F_SQL}) AS max_temp_f FROM weather_obs
WHERE element = 'TMAX' AND {_VALID_VALUE_SQL} GROUP BY station_id
"""

STATION_MIN_TEMPERATURE_CONTAINS_SQL = f"""
SELECT station_id, min({_TEMP_F_SQL}) AS min_temp_f FROM weather_obs
WHERE contains(element, 'TMIN') AND {_VALID_VALUE_SQL} GROUP BY station_id
"""


def station_min_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_min_temperature(load_table(spark, data_dir, "weather_obs"))


def station_max_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_max_temperature(load_table(spark, data_dir, "weather_obs"))


def station_min_temperature_contains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_min_temperature(load_table(spark, data_dir, "weather_obs"), match="contains")


def station_temperature_labels(obs: DataFrame) -> DataFrame:
    """``station_id:  min°F`` with two decimals, rounded half-up, per station."""
    mins = station_min_temperature(obs)
    return mins.select(
        "station_id",
        format_label("%s:  %.2f", "station_id", round_half_up("min_temp_f", 2)).alias("label"),
    )


STATION_TEMPERATURE_LABELS_SQL = f"""
SELECT station_id, station_id || ':  ' || printf('%.2f', round(min({_TEMP_F_SQL}), 2)) AS label
FROM weather_obs WHERE element = 'TMIN' AND {_VALID_VALUE_SQL} GROUP BY station_id
"""


def station_temperature_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_temperature_labels(load_table(spark, data_dir, "weather_obs"))


def _extremes(obs: DataFrame, keys: list[str]) -> DataFrame:
    """Lowest TMIN and highest TMAX in °F per ``keys``, in one aggregate."""
    value = parse_int_text("value", data_type="double")
    readings = (
        obs.where(F.col("element").isin("TMIN", "TMAX"))
        .select(*keys, "element", tenths_celsius_to_fahrenheit(value).alias("temp_f"))
        .where(F.col("temp_f").isNotNull())
    )
    return readings.groupBy(*keys).agg(
        F.min(F.when(F.col("element") == "TMIN", F.col("temp_f"))).alias("min_temp_f"),
        F.max(F.when(F.col("element") == "TMAX", F.col("temp_f"))).alias("max_temp_f"),
    )


def station_temperature_range(obs: DataFrame) -> DataFrame:
    """Per station, lowest ``TMIN`` and highest ``TMAX`` in °F, in one pass."""
    return _extremes(obs, ["station_id"])


STATION_TEMPERATURE_RANGE_SQL = f"""
SELECT station_id,
       min(CASE WHEN element = 'TMIN' THEN {_TEMP_F_SQL} END) AS min_temp_f,
       max(CASE WHEN element = 'TMAX' THEN {_TEMP_F_SQL} END) AS max_temp_f
FROM weather_obs WHERE element IN ('TMIN', 'TMAX') AND {_VALID_VALUE_SQL} GROUP BY station_id
"""


def station_temperature_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_temperature_range(load_table(spark, data_dir, "weather_obs"))


def station_yearly_extremes(obs: DataFrame) -> DataFrame:
    """Per station and calendar year of the observation date, lowest ``TMIN`` and
    highest ``TMAX`` in °F; rows with an invalid date are ignored."""
    year = F.year(parse_yyyymmdd("obs_date"))
    dated = obs.withColumn("_year", year).where(F.col("_year").isNotNull())
    out = _extremes(dated, ["station_id", "_year"])
    return out.select("station_id", F.col("_year").cast("int").alias("year"), "min_temp_f", "max_temp_f")


STATION_YEARLY_EXTREMES_SQL = f"""
SELECT station_id, CAST(year(try_strptime(obs_date, '%Y%m%d')) AS INTEGER) AS year,
       min(CASE WHEN element = 'TMIN' THEN {_TEMP_F_SQL} END) AS min_temp_f,
       max(CASE WHEN element = 'TMAX' THEN {_TEMP_F_SQL} END) AS max_temp_f
FROM weather_obs
WHERE element IN ('TMIN', 'TMAX') AND {_VALID_VALUE_SQL}
  AND regexp_full_match(obs_date, '[0-9]{{8}}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
GROUP BY ALL
"""


def station_yearly_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_yearly_extremes(load_table(spark, data_dir, "weather_obs"))


def weather_values_parsed(obs: DataFrame, strict: bool = False) -> DataFrame:
    """Typed observations: ``YYYYMMDD`` dates and integer values, NULL where invalid.

    With ``strict`` the first invalid date or value fails the job instead.
    """
    return obs.select(
        "station_id",
        parse_yyyymmdd("obs_date", strict).alias("obs_date"),
        "element",
        parse_int_text("value", strict).alias("value_int"),
    )


WEATHER_VALUES_PARSED_SQL = """
SELECT station_id,
       CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS obs_date,
       element,
       CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+') THEN TRY_CAST(trim(value) AS INTEGER) END AS value_int
FROM weather_obs
"""


def weather_values_parsed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_values_parsed(load_table(spark, data_dir, "weather_obs"))


def split_weather_quality(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed valid rows, and the untouched text of rows whose date or value is invalid."""
    date, value = parse_yyyymmdd("obs_date"), parse_int_text("value")
    ok = date.isNotNull() & value.isNotNull()
    valid = obs.where(ok).select("station_id", date.alias("obs_date"), "element", value.alias("value"))
    quarantined = obs.where(~ok)
    return valid, quarantined


def write_weather_quality(obs: DataFrame, base: str) -> tuple[str, str]:
    """Writes typed valid rows and the raw text of invalid rows in one pass.

    Rows go under ``base/status=cleaned`` (typed date and value, raw text left
    NULL) or ``base/status=quarantine`` (raw text, typed fields NULL); read them
    with ``read_cleaned_weather`` and ``read_quarantined_weather``.
    """
    date, value = parse_yyyymmdd("obs_date"), parse_int_text("value")
    ok = date.isNotNull() & value.isNotNull()
    raw_only = [F.when(~ok, F.col(c)).alias(c) for c in WEATHER_FIELDS if c not in ("station_id", "element")]
    tagged = obs.select(
        "station_id",
        "element",
        *raw_only,
        date.alias("obs_day"),
        value.alias("value_int"),
        F.when(ok, F.lit("cleaned")).otherwise(F.lit("quarantine")).alias("status"),
    )
    tagged.write.mode("errorifexists").partitionBy("status").parquet(base)
    return f"{base}/status=cleaned", f"{base}/status=quarantine"


def read_cleaned_weather(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], "station_id string, obs_date date, element string, value int")
    return spark.read.parquet(path).select(
        "station_id", F.col("obs_day").alias("obs_date"), "element", F.col("value_int").alias("value")
    )


def read_quarantined_weather(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in WEATHER_FIELDS))
    return spark.read.parquet(path).select(*WEATHER_FIELDS)


def weather_quality_split_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes cleaned and quarantined observations under ``out_dir``; returns the cleaned table."""
    obs = load_table(spark, data_dir, "weather_obs")
    cleaned, _ = write_weather_quality(obs, out_dir or fresh_dir(spark, "weather-quality"))
    return read_cleaned_weather(spark, cleaned)


WEATHER_QUALITY_SPLIT_SQL = """
SELECT station_id, CAST(strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date, element,
       TRY_CAST(trim(value) AS INTEGER) AS value
FROM weather_obs
WHERE regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL
  AND regexp_full_match(trim(value), '[+-]?[0-9]+') AND TRY_CAST(trim(value) AS INTEGER) IS NOT NULL
"""


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless comma-delimited observations, every field as text, fields named."""
    return scan_csv_untyped(spark, path, ",", WEATHER_FIELDS)


# ------------------------------------------------------- anomalies and trends

MISSING_VALUE = -9999


def daily_temperatures(obs: DataFrame) -> DataFrame:
    """``(station_id, obs_date, element, temp_f)``: per day the least ``TMIN`` and the greatest
    ``TMAX`` reading in °F. Invalid dates and values, and the mark for a missing one, are left out."""
    value = parse_int_text("value", data_type="double")
    readings = obs.where(F.col("element").isin("TMIN", "TMAX")).select(
        "station_id", parse_yyyymmdd("obs_date").alias("obs_date"), "element", value.alias("_v")
    )
    sound = readings.where(F.col("obs_date").isNotNull() & (F.col("_v") != MISSING_VALUE))
    temp = tenths_celsius_to_fahrenheit("_v")
    return sound.groupBy("station_id", "obs_date", "element").agg(
        F.when(F.col("element") == "TMIN", F.min(temp)).otherwise(F.max(temp)).alias("temp_f")
    )


def _time_of_year() -> WindowSpec:
    """All days of one station, element and calendar month: 31 for each year at most, however
    many readings a station sends."""
    return Window.partitionBy("station_id", "element", F.month("obs_date"))


def station_temperature_anomalies(obs: DataFrame, spreads: float = 3.0, min_days: int = 30) -> DataFrame:
    """Days that were unusually hot or cold for the time of year: more than ``spreads`` standard
    deviations from the station's mean of that month. Months with fewer than ``min_days`` days
    over all years, or without any spread, give none."""
    group = _time_of_year()
    known = daily_temperatures(obs).select(
        "*",
        F.avg("temp_f").over(group).alias("normal_f"),
        F.stddev_pop("temp_f").over(group).alias("_spread"),
        F.count(F.lit(1)).over(group).alias("_days"),
    )
    away = F.col("temp_f") - F.col("normal_f")
    odd = known.where((F.col("_days") >= min_days) & (F.col("_spread") > 0) & (F.abs(away) > spreads * F.col("_spread")))
    return odd.select("station_id", "obs_date", "element", "temp_f", "normal_f", (away / F.col("_spread")).alias("deviation"))


def station_temperature_trends(obs: DataFrame, days_per_unit: float = 3652.5) -> DataFrame:
    """Per station and element, how fast it gets warmer: the slope of a straight line through
    the days' departures from their month's mean, in °F for ten years, and its standard error.

    Days are dealt by station and element once; the monthly means and the line then need
    no further shuffle.
    """
    days = daily_temperatures(obs).repartition("station_id", "element")
    departures = days.select(
        "station_id",
        "element",
        F.datediff("obs_date", F.lit("1970-01-01")).cast("double").alias("_x"),
        (F.col("temp_f") - F.avg("temp_f").over(_time_of_year())).alias("_y"),
    )
    sums = departures.groupBy("station_id", "element").agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_sxx("_y", "_x").alias("_xx"),
        F.regr_sxy("_y", "_x").alias("_xy"),
        F.regr_syy("_y", "_x").alias("_yy"),
    )
    left = F.col("_yy") - F.col("_xy") * F.col("_xy") / F.col("_xx")
    # Below this share of the whole, what is left is rounding of a perfect fit.
    left = F.when(left > 1e-12 * F.col("_yy"), left).otherwise(0.0)
    return sums.where("days >= 3").select(
        "station_id",
        "element",
        "days",
        F.round(F.col("_xy") / F.col("_xx") * days_per_unit, 6).alias("trend"),
        F.round(F.sqrt(left / (F.col("days") - 2) / F.col("_xx")) * days_per_unit, 6).alias("std_error"),
    )


_DAILY_SQL = f"""
WITH r AS (
  SELECT station_id, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date, element, {_TEMP_F_SQL} AS f
  FROM weather_obs
  WHERE element IN ('TMIN', 'TMAX') AND {_VALID_VALUE_SQL} AND TRY_CAST(trim(value) AS DOUBLE) <> -9999
    AND regexp_full_match(obs_date, '[0-9]{{8}}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL),
d AS (SELECT station_id, obs_date, element, CASE element WHEN 'TMIN' THEN min(f) ELSE max(f) END AS temp_f
      FROM r GROUP BY station_id, obs_date, element)
"""

STATION_TEMPERATURE_ANOMALIES_SQL = _DAILY_SQL + """,
g AS (SELECT station_id, element, month(obs_date) AS m, avg(temp_f) AS normal_f, stddev_pop(temp_f) AS s
      FROM d GROUP BY ALL HAVING count(*) >= 30 AND s > 0)
SELECT station_id, obs_date, element, temp_f, normal_f, (temp_f - normal_f) / s AS deviation
FROM d JOIN g USING (station_id, element) WHERE month(obs_date) = m AND abs(temp_f - normal_f) > 3 * s
"""

STATION_TEMPERATURE_TRENDS_SQL = _DAILY_SQL + """,
p AS (SELECT station_id, element, date_diff('day', DATE '1970-01-01', obs_date) AS x,
             temp_f - avg(temp_f) OVER (PARTITION BY station_id, element, month(obs_date)) AS y FROM d),
l AS (SELECT station_id, element, count(*) AS days, regr_slope(y, x) AS b, avg(x) AS mx, avg(y) AS my,
             regr_sxx(y, x) AS xx FROM p GROUP BY ALL HAVING count(*) >= 3)
SELECT station_id, element, days, round(any_value(b) * 3652.5, 6) AS trend,
       round(sqrt(sum(pow(y - my - b * (x - mx), 2)) / (days - 2) / any_value(xx)) * 3652.5, 6) AS std_error
FROM p JOIN l USING (station_id, element) GROUP BY station_id, element, days
"""


def station_temperature_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_temperature_anomalies(load_table(spark, data_dir, "weather_obs"))


def station_temperature_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_temperature_trends(load_table(spark, data_dir, "weather_obs"))
