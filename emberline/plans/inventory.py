"""Row counts of the input tables, and loading of raw lines with a report on their fields."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.columns import parse_int_text, parse_yyyymmdd
from emberline.session import table_path
from emberline.sources.files import scan_csv_schema
from emberline.sources.tables import SCHEMAS, TABLE_NAMES, load_table

#: Fields of raw lines that must parse, by table.
PARSED_FIELDS = {"persons": ["age", "friend_count"], "purchases": ["amount"], "weather_obs": ["obs_date", "value"]}


def table_row_counts(spark: SparkSession, data_dir: str, tables: list[str] | None = None) -> DataFrame:
    """One row per table: its name and number of rows (Parquet footers answer the count)."""
    parts = [
        load_table(spark, data_dir, name).select(F.lit(1).alias("_one")).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), "n"
        )
        for name in (tables or TABLE_NAMES)
    ]
    return reduce(DataFrame.unionByName, parts)


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n FROM {name}" for name in TABLE_NAMES
)


def load_raw_lines(spark: SparkSession, paths: dict[str, str], out_dir: str, multi_line: Collection[str] = ()) -> DataFrame:
    """Loads comma-delimited lines of people, purchases or weather (``paths`` by table name)
    into typed tables under ``out_dir`` and reports on the fields that had to parse.

    Lines are read by position. A missing or malformed field becomes NULL and its row stays.
    The report has one row per table and field: ``source, field, n_rows, n_null,
    n_distinct`` (non-NULL values). ``multi_line`` names the tables
    whose quoted fields may hold line breaks; each of their files is read by one task.
    """
    parts = []
    for source, path in paths.items():
        rows = scan_csv_schema(spark, path, SCHEMAS[source], multi_line=source in multi_line)
        if source == "weather_obs":
            rows = rows.withColumns({"obs_date": parse_yyyymmdd("obs_date"), "value": parse_int_text("value")})
        target = table_path(out_dir, source)
        rows.write.mode("errorifexists").parquet(target)
        loaded = spark.read.schema(rows.schema).parquet(target)
        parts += [
            loaded.agg(
                F.lit(source).alias("source"),
                F.lit(field).alias("field"),
                F.count("*").alias("n_rows"),
                F.count_if(F.col(field).isNull()).alias("n_null"),
                F.count_distinct(field).alias("n_distinct"),
            )
            for field in PARSED_FIELDS[source]
        ]
    return reduce(DataFrame.unionByName, parts)
