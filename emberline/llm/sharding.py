"""A reproducible shuffle of all rows into shards of nearly equal counts.

Rows are numbered in the order of their ids. A Feistel network permutes the numbers from 0
to n - 1, and where its somewhat larger domain leads outside, it is applied again until it
leads back. Shard and place in the shard follow from the permuted number, so any row's
place can be computed from its number alone, and any task can be repeated.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.llm.common import documents, stored

SHARDS = 8
ROUNDS = 4
SEED = 20240229
#: Steps outside after which a row's walk is given up; it takes one or two.
MAX_WALK = 64


def _divided(x: Column, by: int) -> Column:
    return F.call_function("div", x, F.lit(by).cast("long"))


def _network(x: Column, a: int, b: int, seed: int) -> Column:
    """A permutation of 0 to a * b - 1: two parts, each in turn moved by a hash of the other."""
    left, right = x % a, _divided(x, a)
    for turn in range(ROUNDS):
        size = (a, b)[turn % 2]
        left, right = right, (left + F.pmod(F.xxhash64(right, F.lit(seed + turn)), F.lit(size))) % size
    return left + right * a


def permuted(number: Column, n: int, seed: int = SEED) -> Column:
    """Where the row with this number, from 0 to ``n`` - 1, goes among ``n`` rows.

    The domain exceeds ``n`` by less than its square root. Up to 4096 rows, no walk outside
    can be longer than ``MAX_WALK``; beyond, each step has a chance below 1/64 to stay
    outside, and a row that never came back would raise an error.
    """
    a = isqrt(max(n - 1, 0)) + 1
    b = max(1, -(-n // a))
    first = _network(number.cast("long"), a, b, seed)
    steps = F.sequence(F.lit(1), F.lit(MAX_WALK))
    walk = F.aggregate(steps, first, lambda x, _: F.when(x < n, x).otherwise(_network(x, a, b, seed)))
    back = F.when(walk < n, walk).otherwise(F.raise_error(F.lit("a row found no place")).cast("long"))
    return F.when(first < n, first).otherwise(back)


def numbered(rows: DataFrame, order: list[str], label: str = "ranked") -> DataFrame:
    """``rows`` with their rank in ``number``, from 0 on. Ranks are built from places within
    sorted parts and the sizes of the parts before; no part holds all rows."""
    within = F.monotonically_increasing_id().alias("at")
    parts = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).select("*", within), label)
    part = F.shiftright("at", 33).alias("part")
    sizes = parts.groupBy(part).agg(F.count("*").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    place = F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return parts.withColumn("part", part).join(offsets, "part").withColumn("number", F.col("offset") + place).drop("part", "at", "offset")


def shard(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (bytes of its text and one more),
    ``text_crc32``, ``law`` ('rows'), ``shard``, ``slot`` (its place there, from 0 without
    gaps) and ``grown_shard`` (null: another number of shards deals all rows anew).

    Counts of shards differ by one at most. A null text has no bytes. Rows that repeat an
    id each have a place. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("doc_size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    ranked = numbered(rows, ["doc_id", "text_crc32", "doc_size"])
    place = ranked.select("*", permuted(F.col("number"), ranked.count(), seed).alias("place"))
    return place.select(
        "doc_id",
        F.col("doc_size").alias("size"),
        "text_crc32",
        F.lit("rows").alias("law"),
        (F.col("place") % shards).cast("int").alias("shard"),
        _divided(F.col("place"), shards).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sharding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shard and its place there."""
    return shard(documents(spark, folder))
