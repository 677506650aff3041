"""Rating and catalogue analyses: histograms, popularity rankings, per-movie and
per-user summaries, catalogue clean-up and rating quality checks.

Every aggregate counts first and attaches titles afterwards, so the join sees one
row per movie rather than one per rating, and the grouped counts run as partial
aggregates before the shuffle. A movie that holds a large share of all ratings is
therefore reduced inside each task before any data moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.columns import utc_year
from emberline.operators.relational import (
    count_by_value,
    join_broadcast_lookup,
    lookup_by_key,
    top_k,
    top_k_per_group,
)
from emberline.session import fresh_dir, path_exists
from emberline.sources.tables import load_table

# ------------------------------------------------------------------ helpers


def catalogue_titles(movies: DataFrame) -> DataFrame:
    """One title per movie id: the greatest title by string order, NULL if none."""
    return movies.groupBy("movie_id").agg(F.max("title").alias("title"))


def with_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Adds the greatest catalogue title of each ``movie_id`` (NULL when unknown)."""
    return df.join(catalogue_titles(movies), "movie_id", "left")


# ---------------------------------------------------------------- histograms


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per rating value, NULL and out-of-range values included, highest first."""
    return count_by_value(ratings.select("rating"), "rating").orderBy(F.col("rating").desc_nulls_last())


RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n FROM ratings GROUP BY rating ORDER BY rating DESC NULLS LAST
"""


def rating_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_histogram(load_table(spark, data_dir, "ratings"))


def rating_histogram_by_year(ratings: DataFrame) -> DataFrame:
    """Rows per (UTC calendar year of the rating time, rating value)."""
    return (
        ratings.select(utc_year("rated_at").alias("year"), "rating")
        .groupBy("year", "rating")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("year").asc(), F.col("rating").desc_nulls_last())
    )


RATING_HISTOGRAM_BY_YEAR_SQL = """
SELECT CAST(year(rated_at AT TIME ZONE 'UTC') AS INTEGER) AS year, rating, count(*) AS n
FROM ratings GROUP BY ALL ORDER BY year, rating DESC NULLS LAST
"""


def rating_histogram_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_histogram_by_year(load_table(spark, data_dir, "ratings"))


def sampled_rating_histogram(ratings: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Histogram estimated from a Bernoulli sample: sampled rows per value / fraction."""
    scale = 1.0 / fraction
    return (
        ratings.select("rating")
        .sample(withReplacement=False, fraction=fraction, seed=seed)
        .groupBy("rating")
        .agg(F.round(F.count(F.lit(1)) * F.lit(scale)).cast("bigint").alias("n_est"))
    )


def sampled_rating_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampled_rating_histogram(load_table(spark, data_dir, "ratings"))


# ------------------------------------------------------------- popularity


def popular_movies(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most rated movies with their titles, by join semantics.

    Ids missing from the catalogue drop out; an id listed with several titles gives
    one row per distinct title, each with the id's full count.
    """
    counts = count_by_value(ratings.select("movie_id"), "movie_id")
    titles = movies.select("movie_id", "title").distinct()
    joined = counts.join(titles, "movie_id", "inner").select("movie_id", "title", "n")
    return top_k(joined, "n", k, tie_break=["movie_id", F.col("title").asc_nulls_first()])


POPULAR_MOVIES_SQL = """
WITH c AS (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id),
t AS (SELECT DISTINCT movie_id, title FROM movies)
SELECT c.movie_id, t.title, c.n FROM c JOIN t USING (movie_id)
ORDER BY n DESC, movie_id, title NULLS FIRST LIMIT 10
"""


def popular_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return popular_movies(load_table(spark, data_dir, "ratings"), load_table(spark, data_dir, "movies"))


def popular_movies_lookup(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = 10,
    on_missing: str = "error",
) -> DataFrame:
    """The ``k`` most rated movies, one row per id, titles looked up from the catalogue.

    ``on_missing="error"`` fails the job when any counted id is unknown (every count
    is checked); ``"null"`` ranks first and looks up only the ``k`` winners.
    """
    counts = count_by_value(ratings.select("movie_id"), "movie_id")
    catalogue = movies.select("movie_id", "title")
    if on_missing == "error":
        looked_up = join_broadcast_lookup(counts, catalogue, "movie_id", "title", on_missing="error")
        return top_k(looked_up.select("movie_id", "title", "n"), "n", k, tie_break=["movie_id"])
    winners = top_k(counts, "n", k, tie_break=["movie_id"])
    looked_up = join_broadcast_lookup(winners, catalogue, "movie_id", "title", on_missing="null")
    return looked_up.select("movie_id", "title", "n").orderBy(F.col("n").desc(), F.col("movie_id").asc())


POPULAR_MOVIES_LOOKUP_SQL = """
WITH c AS (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id),
t AS (SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id)
SELECT c.movie_id, t.title, c.n FROM c LEFT JOIN t USING (movie_id)
ORDER BY n DESC, movie_id LIMIT 10
"""


def popular_movies_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup form that tolerates ids missing from the catalogue (NULL title)."""
    return popular_movies_lookup(
        load_table(spark, data_dir, "ratings"), load_table(spark, data_dir, "movies"), on_missing="null"
    )


def popular_movies_by_year(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most rated movies of each UTC calendar year, ranked 1..k."""
    counts = (
        ratings.select(utc_year("rated_at").alias("year"), "movie_id")
        .groupBy("year", "movie_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = top_k_per_group(counts, ["year"], [F.col("n").desc(), F.col("movie_id").asc()], k)
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "movie_id", "n")


POPULAR_MOVIES_BY_YEAR_SQL = """
WITH c AS (SELECT CAST(year(rated_at AT TIME ZONE 'UTC') AS INTEGER) AS year, movie_id, count(*) AS n
           FROM ratings GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY n DESC, movie_id) AS INTEGER) AS rank FROM c)
SELECT year, rank, movie_id, n FROM r WHERE rank <= 10
"""


def popular_movies_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return popular_movies_by_year(load_table(spark, data_dir, "ratings"))


# -------------------------------------------------------------- summaries


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie: rows, non-NULL ratings, mean stars, distinct raters, and title.

    Nearly every row has a user and movie of its own, so rows are dealt out by both before they
    are summed; a task that sums what it has read would keep almost all of it in memory.
    """
    width = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_user = (
        ratings.select("movie_id", "user_id", "rating")
        .repartition(width, "movie_id", "user_id")
        .groupBy("movie_id", "user_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("rating").alias("rated"), F.sum("rating").alias("stars"))
    )
    stats = per_user.groupBy("movie_id").agg(
        F.sum("rows").alias("n_rows"),
        F.sum("rated").alias("n_rated"),
        F.try_divide(F.sum("stars").cast("double"), F.sum("rated")).alias("mean_rating"),
        F.count("user_id").alias("n_users"),
    )
    return with_titles(stats, movies).select("movie_id", "title", "n_rows", "n_rated", "mean_rating", "n_users")


MOVIE_RATING_STATS_SQL = """
WITH s AS (SELECT movie_id, count(*) AS n_rows, count(rating) AS n_rated, avg(rating) AS mean_rating,
                  count(DISTINCT user_id) AS n_users FROM ratings GROUP BY movie_id),
t AS (SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id)
SELECT s.movie_id, t.title, n_rows, n_rated, mean_rating, n_users FROM s LEFT JOIN t USING (movie_id)
"""


def movie_rating_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_rating_stats(load_table(spark, data_dir, "ratings"), load_table(spark, data_dir, "movies"))


def top_rated_movies(ratings: DataFrame, movies: DataFrame, min_ratings: int = 50, k: int = 10) -> DataFrame:
    """The ``k`` best mean ratings among movies with more than ``min_ratings`` ratings."""
    stats = (
        ratings.groupBy("movie_id")
        .agg(F.avg("rating").alias("mean_rating"), F.count("rating").alias("n_rated"))
        .where(F.col("n_rated") > min_ratings)
    )
    best = top_k(stats, "mean_rating", k, tie_break=["movie_id"])
    return (
        with_titles(best, movies)
        .select("movie_id", "title", "mean_rating", "n_rated")
        .orderBy(F.col("mean_rating").desc(), F.col("movie_id").asc())
    )


TOP_RATED_MOVIES_SQL = """
WITH s AS (SELECT movie_id, avg(rating) AS mean_rating, count(rating) AS n_rated FROM ratings
           GROUP BY movie_id HAVING count(rating) > 50),
t AS (SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id)
SELECT s.movie_id, t.title, mean_rating, n_rated FROM s LEFT JOIN t USING (movie_id)
ORDER BY mean_rating DESC, movie_id LIMIT 10
"""


def top_rated_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rated_movies(load_table(spark, data_dir, "ratings"), load_table(spark, data_dir, "movies"))


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies, mean stars, first and last rating time."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
    )


USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       min(rated_at) AS first_at, max(rated_at) AS last_at
FROM ratings GROUP BY user_id
"""


def user_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_activity(load_table(spark, data_dir, "ratings"))


def approx_distinct_raters_per_movie(ratings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per movie; the set of movies is exact."""
    return ratings.groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("n_users_approx")
    )


def approx_distinct_raters_per_movie_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_raters_per_movie(load_table(spark, data_dir, "ratings"))


# --------------------------------------------------------------- catalogue


def movie_name_lookup(movies: DataFrame, movie_id: int = 50) -> DataFrame:
    """Every catalogue title listed for ``movie_id`` (NULL titles included)."""
    return lookup_by_key(movies, "movie_id", movie_id, "title")


MOVIE_NAME_LOOKUP_SQL = "SELECT title FROM movies WHERE movie_id = 50"


def movie_name_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_name_lookup(load_table(spark, data_dir, "movies"))


def movie_catalog_dedup(movies: DataFrame) -> DataFrame:
    """One catalogue row per id: the row with the greatest title (NULL titles lose)."""
    cols = movies.columns
    best = movies.groupBy("movie_id").agg(
        F.max_by(F.struct(*cols), F.struct(F.col("title").isNotNull(), F.col("title"))).alias("_row")
    )
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


MOVIE_CATALOG_DEDUP_SQL = """
SELECT movie_id, title, release_date, url, genres FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY title DESC NULLS LAST) AS rn FROM movies)
WHERE rn = 1
"""


def movie_catalog_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_catalog_dedup(load_table(spark, data_dir, "movies"))


# ------------------------------------------------------------ rating quality

def quality_reason():
    """Why a rating row is quarantined: ``null_rating`` or ``rating_out_of_range``."""
    return F.when(F.col("rating").isNull(), F.lit("null_rating")).when(
        (F.col("rating") < 1) | (F.col("rating") > 5), F.lit("rating_out_of_range")
    )


def split_rating_quality(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows (rating 1..5) and quarantined rows with a ``reason`` column."""
    valid = ratings.where(F.col("rating").between(1, 5))
    quarantined = ratings.where(~F.coalesce(F.col("rating").between(1, 5), F.lit(False))).withColumn(
        "reason", quality_reason()
    )
    return valid, quarantined


def write_rating_quality(ratings: DataFrame, base: str) -> tuple[str, str]:
    """Writes the cleaned and the quarantine table in one pass over ``ratings``.

    Every row is tagged once and written under ``base/status=cleaned`` or
    ``base/status=quarantine`` (with its ``reason``); the two folders are the two
    tables. Returns their paths.
    """
    reason = quality_reason()
    tagged = ratings.withColumn("reason", reason).withColumn(
        "status", F.when(reason.isNull(), F.lit("cleaned")).otherwise(F.lit("quarantine"))
    )
    tagged.write.mode("errorifexists").partitionBy("status").parquet(base)
    return f"{base}/status=cleaned", f"{base}/status=quarantine"


def read_split_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """One side of a written quality split (empty when no row went to that side)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


RATINGS_QUALITY_SPLIT_SQL = "SELECT * FROM ratings WHERE rating BETWEEN 1 AND 5"

CLEANED_RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating int, rated_at timestamp"
QUARANTINED_RATINGS_SCHEMA = CLEANED_RATINGS_SCHEMA + ", reason string"


def ratings_quality_split_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes cleaned and quarantined ratings under ``out_dir``; returns the cleaned table."""
    cleaned, _ = write_rating_quality(load_table(spark, data_dir, "ratings"), out_dir or fresh_dir(spark, "ratings-quality"))
    return read_split_table(spark, cleaned, CLEANED_RATINGS_SCHEMA)


# ---------------------------------------------------------- late arrivals


def arrival_order(ratings: DataFrame) -> DataFrame:
    """Adds the arrival position of each row: ``_file`` (path) and ``_row`` (index in
    the file). Files arrive in path order and rows in file order."""
    return ratings.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )


def late_ratings_report(ratings: DataFrame, lateness_seconds: int = 3600, block_rows: int = 1 << 20) -> DataFrame:
    """Rows whose event time is more than ``lateness_seconds`` before the greatest
    event time of all rows that arrived before them, with that lag in seconds.

    ``ratings`` must come straight from a file scan, since arrival order is read from
    the file metadata. The running maximum over the whole arrival order is computed
    as a two-level prefix maximum: rows are cut into blocks of ``block_rows``
    consecutive rows; a window over the small table of block maxima (one row per
    block) gives the maximum of all earlier blocks, and a window per block that of
    earlier rows in the same block. Blocks whose earliest event is not late against
    anything up to their end hold no late row and are not sorted. No window ever holds
    more than one block, and the block table is broadcast only after a count bounds it.
    """
    from pyspark.sql import Window

    from emberline.operators.relational import bounded_broadcast

    t = F.unix_micros("rated_at")
    rows = arrival_order(ratings).withColumn("_t", t).withColumn("_blk", F.floor(F.col("_row") / F.lit(block_rows)))
    block_max = rows.groupBy("_file", "_blk").agg(F.max("_t").alias("_bmax"), F.min("_t").alias("_bmin"))
    earlier_blocks = Window.orderBy("_file", "_blk").rowsBetween(Window.unboundedPreceding, -1)
    block_prefix = block_max.select("_file", "_blk", "_bmax", "_bmin", F.max("_bmax").over(earlier_blocks).alias("_before_blk"))
    late = F.lit(lateness_seconds * 1_000_000)
    may_be_late = F.greatest("_before_blk", "_bmax") - F.col("_bmin") > late
    within = Window.partitionBy("_file", "_blk").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    suspects = rows.join(bounded_broadcast(block_prefix.where(may_be_late)), ["_file", "_blk"])
    with_prev = suspects.withColumn("_before_row", F.max("_t").over(within))
    prev = F.greatest(F.col("_before_row"), F.col("_before_blk"))
    lag = prev - F.col("_t")
    return with_prev.where(lag > late).select(
        "user_id",
        "movie_id",
        "rating",
        "rated_at",
        F.floor(lag / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
    )


def late_ratings_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_ratings_report(load_table(spark, data_dir, "ratings"))


# ------------------------------------------------------------------ genres


def genre_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: rating rows, movies rated, and mean stars over non-NULL ratings.

    Each movie id takes the genres of its de-duplicated catalogue row (greatest
    title), so a re-issued entry is not counted twice; ratings of ids missing from
    the catalogue, and movies without genres, do not contribute. Ratings are
    reduced to one row per movie before the (catalogue-sized) join.
    """
    per_movie = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("rating").alias("_rated"),
        F.sum(F.col("rating").cast("bigint")).alias("_stars"),
    )
    genres = movie_catalog_dedup(movies.select("movie_id", "title", "release_date", "url", "genres")).select(
        "movie_id", F.explode(F.array_distinct("genres")).alias("genre")
    )
    return (
        per_movie.join(genres, "movie_id")
        .groupBy("genre")
        .agg(
            F.sum("_rows").alias("n_ratings"),
            F.count(F.lit(1)).alias("n_movies"),
            (F.sum("_stars") / F.sum("_rated")).alias("mean_rating"),
        )
        .orderBy(F.col("n_ratings").desc(), F.col("genre").asc())
    )


GENRE_POPULARITY_SQL = """
WITH c AS (SELECT movie_id, count(*) AS r, count(rating) AS k, sum(rating) AS s FROM ratings GROUP BY movie_id),
d AS (SELECT movie_id, genres FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY title DESC NULLS LAST) AS rn FROM movies)
      WHERE rn = 1),
g AS (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM d)
SELECT genre, CAST(sum(r) AS BIGINT) AS n_ratings, count(*) AS n_movies,
       CAST(sum(s) AS DOUBLE) / sum(k) AS mean_rating
FROM c JOIN g USING (movie_id) GROUP BY genre ORDER BY n_ratings DESC, genre
"""


def genre_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_popularity(load_table(spark, data_dir, "ratings"), load_table(spark, data_dir, "movies"))
