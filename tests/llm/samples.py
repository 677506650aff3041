"""Small tables for the tests. All texts are made up."""

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "the of and river stone light cloud garden window paper silver morning winter Él über naïve don't 42 x".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def texts(seed: int = 1, n: int = 60) -> list[str | None]:
    """Plain texts with copies, near copies, shared passages, and odd ones."""
    rng = random.Random(seed)
    passage = sentence(rng, 20)
    found: list[str | None] = [sentence(rng, rng.randint(5, 120)) for _ in range(n)]
    found += [found[3], found[3], found[5].replace(" ", "\n", 2), found[7] + " end"]
    found += [f"{sentence(rng, 9)} {passage}\n{sentence(rng, 4)}" for _ in range(5)]
    found += [None, "", "", " \t\n", "one", "two words", "\n\na  b \x0b c\r\n", "z" * 30_000, sentence(rng, 4000)]
    return found


def table(spark: SparkSession, rows: list[str | None]) -> DataFrame:
    """The texts under ids in another order, with columns whose names operators use too."""
    made = [(i * 7 % 1000, t, "en", None if i % 9 == 0 else "web", i, "x", "y", 1.0) for i, t in enumerate(rows)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, kept string, count double"
    return spark.createDataFrame(made, schema)


def by_id(df: DataFrame) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def ids_and_texts(df: DataFrame) -> list[tuple[int, str]]:
    return sorted((r["doc_id"], r["text"] or "") for r in df.select("doc_id", "text").collect())
