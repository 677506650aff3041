"""Loading raw text inputs into the Parquet table layout the jobs read.

Each input table has a plain-text form: tab-separated ratings with Unix seconds,
a pipe-delimited Latin-1 catalogue, comma-separated people, purchases and weather
observations, plain book text, adjacency lines and space-delimited hero names.
``ingest_text_table`` reads one of them with its fixed schema and writes it as
``<out_dir>/<name>.parquet``, after which every job runs unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.session import table_path
from emberline.sources.files import scan_csv_schema, scan_csv_untyped, scan_text
from emberline.sources.tables import SCHEMAS, WEATHER_FIELDS


#: Genres in the order of their flags in a catalogue line.
GENRE_FLAGS = (
    "unknown Action Adventure Animation Children Comedy Crime Documentary Drama Fantasy "
    "Noir Horror Musical Mystery Romance SciFi Thriller War Western"
).split()


def read_flagged_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Movies from Latin-1 lines of id, title, release date (``01-Jan-1995``), video date, URL
    and one 0/1 flag per genre, delimited by ``|``.

    ``genres`` holds the names of the set flags in alphabetical order, without ``unknown``;
    empty text is NULL.
    """
    flags = ", ".join(f"`{g}` string" for g in GENRE_FLAGS)
    schema = f"movie_id bigint, title string, release_date string, video_date string, url string, {flags}"
    raw = scan_csv_schema(spark, path, schema, sep="|", encoding="ISO-8859-1", multi_line=True)
    genres = [F.when(F.col(g) == "1", F.lit(g)) for g in sorted(GENRE_FLAGS) if g != "unknown"]
    return raw.select(
        "movie_id",
        F.nullif("title", F.lit("")).alias("title"),
        F.try_to_date("release_date", "dd-MMM-yyyy").alias("release_date"),
        F.nullif("url", F.lit("")).alias("url"),
        F.array_compact(F.array(*genres)).alias("genres"),
    )


def read_text_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """One input table from its text form, typed as the table's fixed schema."""
    if name == "ratings":
        raw = scan_csv_schema(spark, path, "user_id bigint, movie_id bigint, rating int, unix_time bigint", sep="\t")
        return raw.select("user_id", "movie_id", "rating", F.timestamp_seconds("unix_time").alias("rated_at"))
    if name == "movies":
        return read_flagged_catalogue(spark, path)
    if name == "persons":
        return scan_csv_schema(spark, path, SCHEMAS["persons"])
    if name == "purchases":
        return scan_csv_schema(spark, path, SCHEMAS["purchases"])
    if name == "weather_obs":
        return scan_csv_untyped(spark, path, ",", WEATHER_FIELDS)
    if name == "book_lines":
        # A book is a file: its id is derived from the file path, lines are numbered
        # from 1 in file order. Each file is read whole, so books must fit a task.
        books = spark.read.text(path, wholetext=True).select(
            F.xxhash64(F.col("_metadata.file_path")).alias("book_id"), "value"
        )
        body = F.regexp_replace("value", r"\r?\n$", "")
        lines = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(body, r"\r?\n", -1))
        return books.select("book_id", F.posexplode(lines).alias("_pos", "value")).select(
            "book_id", (F.col("_pos") + 1).cast("int").alias("line_no"), "value"
        )
    if name == "hero_links":
        return scan_text(spark, path).select(F.col("value").alias("line"))
    if name == "heroes":
        return scan_csv_schema(spark, path, SCHEMAS["heroes"], sep=" ", quote='"')
    raise ValueError(f"unknown table {name!r}")


def ingest_text_table(spark: SparkSession, name: str, path: str, out_dir: str) -> str:
    """Writes the text input at ``path`` as the ``name`` table under ``out_dir``."""
    target = table_path(out_dir, name)
    read_text_table(spark, name, path).write.mode("errorifexists").parquet(target)
    return target
