"""Fixed schemas of the input tables and a typed Parquet loader.

Each job reads its inputs with an explicit schema, never by inference, so a file
that drifts from the expected layout fails at read time instead of producing
silently different types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from emberline.session import _join, table_path

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_at", T.TimestampType()),
    ]
)

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("url", T.StringType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
    ]
)

PERSONS_SCHEMA = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("friend_count", T.IntegerType()),
    ]
)

WEATHER_FIELDS = ["station_id", "obs_date", "element", "value", "m_flag", "q_flag", "s_flag", "obs_time"]
WEATHER_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in WEATHER_FIELDS])

BOOK_LINES_SCHEMA = T.StructType(
    [
        T.StructField("book_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("amount", T.FloatType()),
    ]
)

HERO_LINKS_SCHEMA = T.StructType([T.StructField("line", T.StringType())])

HEROES_SCHEMA = T.StructType(
    [
        T.StructField("hero_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "persons": PERSONS_SCHEMA,
    "weather_obs": WEATHER_SCHEMA,
    "book_lines": BOOK_LINES_SCHEMA,
    "purchases": PURCHASES_SCHEMA,
    "hero_links": HERO_LINKS_SCHEMA,
    "heroes": HEROES_SCHEMA,
}

TABLE_NAMES = list(SCHEMAS)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open one input table as a file stream with its fixed schema.

    A streaming file source needs a folder or a glob, so a single-file table is
    addressed through a glob that matches exactly its own file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(exact_glob(data_dir, f"{name}.parquet"))


def exact_glob(folder: str, file_name: str) -> str:
    """A glob matching exactly ``folder/file_name`` (its first letter as a class)."""
    return _join(folder, f"[{file_name[0]}]{file_name[1:]}")
