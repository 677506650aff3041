"""Structured Streaming versions of the running analyses.

Each ``*_stream`` function turns a streaming DataFrame into a streaming
aggregation; the ``*_stream_job`` functions read an input table of the data folder
as a file stream (``max_files_per_trigger`` bounds each micro-batch), run it until
all available input is consumed, and return the final result as a batch DataFrame.
Running totals are kept in the checkpointed state store, so a restarted query
continues them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.columns import parse_int_text, tenths_celsius_to_fahrenheit, utc_date
from emberline.operators.relational import join_broadcast_lookup, top_k
from emberline.plans.words import words
from emberline.session import _join, fresh_dir, path_exists
from emberline.sources.tables import load_table, stream_table
from emberline.streaming.runner import appended, run_changelog_to_end, start_append

# ------------------------------------------------------------ aggregations


def rating_histogram_stream(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def word_count_stream(lines: DataFrame) -> DataFrame:
    return words(lines.select("value")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def customer_spend_stream(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer_id").agg(F.round(F.sum(F.col("amount").cast("double")), 2).alias("total_spent"))


def station_extremes_stream(obs: DataFrame) -> DataFrame:
    temp = tenths_celsius_to_fahrenheit(parse_int_text("value", data_type="double"))
    readings = obs.where(F.col("element").isin("TMIN", "TMAX")).select("station_id", "element", temp.alias("temp_f"))
    return readings.where(F.col("temp_f").isNotNull()).groupBy("station_id").agg(
        F.min(F.when(F.col("element") == "TMIN", F.col("temp_f"))).alias("min_temp_f"),
        F.max(F.when(F.col("element") == "TMAX", F.col("temp_f"))).alias("max_temp_f"),
    )


def daily_movie_counts_stream(ratings: DataFrame) -> DataFrame:
    """Ratings per movie per UTC day of event time. No watermark: a row is counted in
    its own day however late it arrives, so per-(day, movie) state is kept."""
    return ratings.groupBy(utc_date("rated_at").alias("day"), "movie_id").agg(F.count(F.lit(1)).alias("n"))


def hourly_movie_counts_watermarked(ratings: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Hourly event-time counts per movie; rows later than the watermark are dropped
    and the state of closed hours is released."""
    return (
        ratings.withWatermark("rated_at", delay)
        .groupBy(F.window("rated_at", "1 hour").alias("w"), "movie_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "movie_id", "n")
    )


def movie_counts_stream(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))


def ratings_dedup_stream(ratings: DataFrame) -> DataFrame:
    """Each distinct (user, movie, rating, time) event once. Without a watermark the
    seen-event state covers the whole stream, so copies arriving at any lag drop."""
    return ratings.dropDuplicates(["user_id", "movie_id", "rating", "rated_at"])


def rating_events(ratings: DataFrame) -> DataFrame:
    """Events that set a user's rating of a movie; those without stars don't."""
    return ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating", "rated_at")


# ------------------------------------------------------------------- jobs


def _dirs(spark: SparkSession, label: str, state_dir: str | None = None) -> tuple[str, str]:
    """Folders of the results and of the stream's progress: new ones, or those of
    ``state_dir``, where a job that was stopped goes on."""
    base = state_dir or fresh_dir(spark, label)
    return _join(base, "out"), _join(base, "checkpoint")


def streaming_rating_histogram_job(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, state_dir: str | None = None
) -> DataFrame:
    """Running totals; with the ``state_dir`` of an earlier run only new files are read."""
    sink, ckpt = _dirs(spark, "stream-histogram", state_dir)
    return run_changelog_to_end(rating_histogram_stream(stream_table(spark, data_dir, "ratings", max_files_per_trigger)), ["rating"], sink, ckpt)


def streaming_word_count_job(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    sink, ckpt = _dirs(spark, "stream-words")
    return run_changelog_to_end(word_count_stream(stream_table(spark, data_dir, "book_lines", max_files_per_trigger)), ["word"], sink, ckpt)


def streaming_customer_spend_job(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    sink, ckpt = _dirs(spark, "stream-spend")
    return run_changelog_to_end(
        customer_spend_stream(stream_table(spark, data_dir, "purchases", max_files_per_trigger)), ["customer_id"], sink, ckpt
    )


def streaming_station_extremes_job(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    sink, ckpt = _dirs(spark, "stream-stations")
    return run_changelog_to_end(
        station_extremes_stream(stream_table(spark, data_dir, "weather_obs", max_files_per_trigger)), ["station_id"], sink, ckpt
    )


def streaming_daily_movie_counts_job(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    sink, ckpt = _dirs(spark, "stream-daily")
    return run_changelog_to_end(
        daily_movie_counts_stream(stream_table(spark, data_dir, "ratings", max_files_per_trigger)), ["day", "movie_id"], sink, ckpt
    )


def streaming_hourly_movie_counts_watermarked_job(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return hourly_counts_to_end(stream_table(spark, data_dir, "ratings", max_files_per_trigger))


def hourly_counts_to_end(ratings: DataFrame) -> DataFrame:
    """Hourly counts after all of the stream has been read. A watermark acts between
    micro-batches, so rows are dropped as late only if the stream comes in several.

    The count of an hour is final once the watermark has passed it, so it is written once,
    then. Hours that are still open at the end are read from the stream's state.
    """
    spark = ratings.sparkSession
    table, ckpt = _dirs(spark, "stream-hourly")
    counts = hourly_movie_counts_watermarked(ratings)
    start_append(counts, table, ckpt).awaitTermination()
    closed = appended(counts, table)
    if not path_exists(spark, _join(_join(ckpt, "commits"), "0")):
        return closed
    still_open = spark.read.format("statestore").load(ckpt)
    return closed.union(still_open.select("key.window.start", "key.window.end", "key.movie_id", "value.count"))


def streaming_popular_movies_job(spark: SparkSession, data_dir: str, k: int = 10, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running counts per movie kept by the stream; the top ``k`` with titles is read
    from the latest counts."""
    sink, ckpt = _dirs(spark, "stream-popular")
    counts = run_changelog_to_end(movie_counts_stream(stream_table(spark, data_dir, "ratings", max_files_per_trigger)), ["movie_id"], sink, ckpt)
    winners = top_k(counts, "n", k, tie_break=["movie_id"])
    movies = load_table(spark, data_dir, "movies").select("movie_id", "title")
    named = join_broadcast_lookup(winners, movies, "movie_id", "title", on_missing="null")
    return named.select("movie_id", "title", "n").orderBy(F.col("n").desc(), F.col("movie_id").asc())


def streaming_ratings_dedup_job(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, state_dir: str | None = None
) -> DataFrame:
    """Distinct events; with the ``state_dir`` of an earlier run those seen then stay known."""
    table, ckpt = _dirs(spark, "stream-dedup", state_dir)
    events = ratings_dedup_stream(stream_table(spark, data_dir, "ratings", max_files_per_trigger))
    start_append(events, table, ckpt).awaitTermination()
    return appended(events, table)


def current_ratings_to_end(ratings: DataFrame, state_dir: str | None = None) -> DataFrame:
    """Every user's current rating of each movie, after all of the stream has been read.

    The event with the latest ``rated_at`` counts (of several, the greatest rating), whenever
    it arrives. No state but the result itself is kept: each batch adds its newest events
    to the log, and the log's own order by event time settles the rest.
    """
    sink, ckpt = _dirs(ratings.sparkSession, "stream-current", state_dir)
    return run_changelog_to_end(rating_events(ratings), ["user_id", "movie_id"], sink, ckpt, newest=["rated_at", "rating"])


def streaming_current_ratings_job(
    spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, state_dir: str | None = None
) -> DataFrame:
    """Current ratings; with the ``state_dir`` of an earlier run only new files are read."""
    return current_ratings_to_end(stream_table(spark, data_dir, "ratings", max_files_per_trigger), state_dir)


STREAMING_CURRENT_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS age
  FROM ratings WHERE rating IS NOT NULL)
WHERE age = 1
"""


def ingest_stream(
    spark: SparkSession,
    source: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Appends a stream to a Parquet table exactly once; rerunning with the same
    checkpoint resumes after the last committed batch."""
    return start_append(source, table_dir, checkpoint_dir, available_now, processing_time)


STREAMING_RATINGS_DEDUP_SQL = "SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings"

STREAMING_DAILY_MOVIE_COUNTS_SQL = """
SELECT CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day, movie_id, count(*) AS n FROM ratings GROUP BY ALL
"""
