"""Word frequencies over lines of text.

A line is cut at every run of characters other than ASCII letters, digits and
underscore; the pieces are lower-cased. Splitting and exploding stay inside the
JVM, and the grouped count runs a partial aggregate in every task, so very common
words (and the empty token) are reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.columns import ascii_word_tokens
from emberline.operators.relational import top_k, top_k_per_group
from emberline.session import durable
from emberline.sources.files import scan_text
from emberline.sources.tables import load_table


def words(lines: DataFrame, drop_empty: bool = False, unicode: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence (column ``word``), lower-cased after splitting."""
    tokens = lines.select(*keep, F.explode(ascii_word_tokens("value", unicode)).alias("word"))
    tokens = tokens.select(*keep, F.lower("word").alias("word"))
    if drop_empty:
        tokens = tokens.where(F.col("word") != "")
    return tokens


def word_count(lines: DataFrame, drop_empty: bool = False, unicode: bool = False) -> DataFrame:
    """Case-folded word frequencies, most frequent first, ties by word."""
    return (
        words(lines, drop_empty, unicode)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("word").asc())
    )


_TOKENS_SQL = """
WITH t AS (SELECT book_id, lower(unnest(regexp_split_to_array(value, '[^A-Za-z0-9_]+'))) AS word FROM book_lines)
"""

WORD_COUNT_SQL = _TOKENS_SQL + "SELECT word, count(*) AS n FROM t GROUP BY word ORDER BY n DESC, word"


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count(load_table(spark, data_dir, "book_lines").select("value"))


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-empty words, ties by word."""
    counts = words(lines, drop_empty=True).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, "n", k, tie_break=["word"])


TOP_WORDS_SQL = _TOKENS_SQL + "SELECT word, count(*) AS n FROM t WHERE word <> '' GROUP BY word ORDER BY n DESC, word LIMIT 100"


def top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words(load_table(spark, data_dir, "book_lines").select("value"))


def word_count_per_book(lines: DataFrame) -> DataFrame:
    """Non-empty word frequencies within each book."""
    return (
        words(lines, drop_empty=True, keep=("book_id",))
        .groupBy("book_id", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


WORD_COUNT_PER_BOOK_SQL = _TOKENS_SQL + "SELECT book_id, word, count(*) AS n FROM t WHERE word <> '' GROUP BY ALL"


def word_count_per_book_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_per_book(load_table(spark, data_dir, "book_lines").select("book_id", "value"))


def book_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """For each book the ``k`` words that set it apart most from the others, ranked.

    A word scores its occurrences in the book times ln((books + 1) / (books with it + 1)),
    rounded to 6 decimals; a word that every book holds scores 0 and is never listed.
    """
    counts = durable(word_count_per_book(lines))
    holders = counts.groupBy("word").agg(F.count("*").alias("d"))
    books = counts.agg(F.count_distinct("book_id").alias("books")).scalar()
    score = F.round(F.col("n") * F.ln((books + F.lit(1)) / (F.col("d") + F.lit(1))), 6)
    scored = counts.join(holders, "word").withColumn("score", score).where("score > 0")
    ranked = top_k_per_group(scored, ["book_id"], [F.col("score").desc(), F.col("word").asc()], k)
    return ranked.select("book_id", F.col("rank").cast("int").alias("rank"), "word", "n", "score")


BOOK_KEYWORDS_SQL = _TOKENS_SQL + """,
c AS (SELECT book_id, word, count(*) AS n FROM t WHERE word <> '' GROUP BY ALL),
s AS (SELECT book_id, word, n, round(n * ln(((SELECT count(DISTINCT book_id) FROM c) + 1)
             / (count(*) OVER (PARTITION BY word) + 1)), 6) AS score FROM c),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY book_id ORDER BY score DESC, word) AS INTEGER) AS rank FROM s WHERE score > 0)
SELECT book_id, rank, word, n, score FROM r WHERE rank <= 10
"""


def book_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return book_keywords(load_table(spark, data_dir, "book_lines").select("book_id", "value"))


def book_phrases(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` two-word phrases whose words go together far more often than by chance.

    A phrase is two words that follow each other within a line. It scores its occurrences
    times the logarithm of how many times more often it occurs than if first and second
    words were paired at random. Pairs are counted once; the words' own counts are sums
    over distinct pairs.
    """
    tokens = F.filter(F.transform(ascii_word_tokens("value"), F.lower), lambda w: w != "")
    following = F.greatest(F.size("t") - 1, F.lit(0))
    pairs = lines.select(tokens.alias("t")).select(
        F.explode(F.arrays_zip(F.slice("t", 1, following).alias("first_word"), F.slice("t", 2, following).alias("second_word"))).alias("p")
    )
    counts = durable(pairs.groupBy("p.first_word", "p.second_word").agg(F.count(F.lit(1)).alias("n")))
    n_all = counts.agg(F.sum("n").cast("double")).scalar()
    for side in ("first_word", "second_word"):
        counts = counts.join(counts.groupBy(side).agg(F.sum("n").cast("double").alias(f"_{side}")), side)
    score = F.round(F.col("n") * F.ln(F.col("n") * n_all / (F.col("_first_word") * F.col("_second_word"))), 6)
    scored = counts.select("first_word", "second_word", "n", score.alias("score")).where("score > 0")
    best = top_k(scored, "score", k, tie_break=["first_word", "second_word"])
    rank = F.row_number().over(Window.orderBy(F.desc("score"), "first_word", "second_word"))  # over k rows
    return best.select(rank.alias("rank"), "first_word", "second_word", "n", "score")


BOOK_PHRASES_SQL = """
WITH l AS (SELECT list_filter(regexp_split_to_array(lower(value), '[^a-z0-9_]+'), lambda w: w <> '') AS t
           FROM (SELECT translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS value FROM book_lines)),
p AS (SELECT unnest(list_zip(t[:-2], t[2:])) AS p FROM l WHERE len(t) > 1),
c AS (SELECT p[1] AS first_word, p[2] AS second_word, count(*) AS n FROM p GROUP BY ALL),
s AS (SELECT *, round(n * ln(n * CAST(sum(n) OVER () AS DOUBLE)
             / (CAST(sum(n) OVER (PARTITION BY first_word) AS DOUBLE) * sum(n) OVER (PARTITION BY second_word))), 6) AS score FROM c)
SELECT CAST(row_number() OVER (ORDER BY score DESC, first_word, second_word) AS INTEGER) AS rank, first_word, second_word, n, score
FROM s WHERE score > 0 ORDER BY rank LIMIT 100
"""


def book_phrases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return book_phrases(load_table(spark, data_dir, "book_lines").select("value"))


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the vocabulary size, empty token included."""
    return words(lines).agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("n_words_approx"))


def approx_distinct_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_words(load_table(spark, data_dir, "book_lines").select("value"))


def approx_top_words(lines: DataFrame, k: int = 100, capacity: int = 10_000) -> DataFrame:
    """The ``k`` most frequent non-empty words, estimated in one pass.

    Each task keeps a sketch of at most ``capacity`` words. A count is exact while the
    vocabulary fits, and otherwise off by a few times the number of tokens over
    ``capacity`` at most.
    """
    top = words(lines, drop_empty=True).agg(F.call_function("approx_top_k", F.col("word"), F.lit(k), F.lit(capacity)).alias("top"))
    return top.select(F.inline("top")).toDF("word", "n").orderBy(F.col("n").desc(), "word")


def approx_top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_words(load_table(spark, data_dir, "book_lines").select("value"))


def read_book_text(spark: SparkSession, path: str) -> DataFrame:
    """Plain text book files back as one row per line (``value``), blank lines kept."""
    return scan_text(spark, path)
