"""Near-duplicate detection by SimHash fingerprints and an index over byte positions.

A fingerprint has 64 bits, which are 8 bytes at fixed positions. Fingerprints that differ
in at most 3 bits differ in at most 3 bytes, so they share at least 5. The index lists
fingerprints under groups of 3 positional bytes, chosen so that any 5 shared bytes hold
one whole group; pairs that meet in a list are tallied over all 8 positions, and those
with the guaranteed 5 are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from emberline.llm.common import documents, drop_marked, stored, text_slices
from emberline.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 3
POSITIONS = range(8)
#: Of any 5 positions, 3 lie in one half: every set of 3 within a half is a group.
TRIPLES = [t for half in (range(4), range(4, 8)) for t in combinations(half, 3)]
#: Groups for lists that are too long under 3 bytes: all sets of 5.
FIVES = list(combinations(POSITIONS, 5))
LONG_LIST = 2000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A-Z count as lower case. A shingle's hash is XXH64 (seed 42) of its words joined by
    one space; a bit is 1 if it is set in more than half of the hashes. A text of fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(begins[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns ``keep`` and ``bits`` (the fingerprint as a signed 64-bit number)
    for every document."""
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *keep, "text")
    kinds = StructType(own.schema.fields[:-1]).add("bits", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            bits = [fingerprint(t, shingle_words) for t in part.column("text").to_pylist()]
            yield pa.record_batch([*part.columns[:-1], pa.array(bits, pa.int64())], names=kinds.names)

    return own.mapInArrow(run, kinds)


def _byte(bits: str | Column, position: int) -> Column:
    return F.shiftrightunsigned(bits, 8 * position).bitwiseAND(F.lit(255))


def _key(positions: tuple[int, ...]) -> Column:
    """The bytes at these positions with a mark of the positions themselves."""
    mask = sum(255 << (8 * p) for p in positions)
    signed = mask - (1 << 64) if mask >> 63 else mask
    return F.struct(F.lit(sum(1 << p for p in positions)).alias("at"), F.col("bits").bitwiseAND(F.lit(signed)).alias("is"))


def _listed(prints: DataFrame, groups: list[tuple[int, ...]]) -> DataFrame:
    return prints.select("bits", F.explode(F.array(*map(_key, groups))).alias("key")).select("bits", "key.at", "key.is")


def _pairs(lists: DataFrame, max_bits: int) -> DataFrame:
    a, b = lists.alias("a"), lists.alias("b")
    x, y = F.col("a.bits"), F.col("b.bits")
    shared = sum((F.when(_byte(x, p) == _byte(y, p), 1).otherwise(0) for p in POSITIONS), F.lit(0))
    close = (shared >= 8 - max_bits) & (F.bit_count(x.bitwiseXOR(y)) <= max_bits)
    met = a.join(b, (F.col("a.at") == F.col("b.at")) & (F.col("a.is") == F.col("b.is")) & (x < y) & close)
    return met.select(x.alias("x"), y.alias("y"))


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS, long_list: int = LONG_LIST) -> DataFrame:
    """Pairs ``x < y`` of distinct fingerprints (column ``bits``) at ``max_bits`` (3 at most)
    or fewer differing bits.

    Lists of more than ``long_list`` fingerprints are split by two more shared bytes,
    which every wanted pair has; no pair is lost.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the index finds pairs of up to 3 differing bits")
    lists = _listed(prints, TRIPLES)
    long = lists.groupBy("at", "is").count().where(F.col("count") > long_list).select("at", "is")
    if long.isEmpty():
        return _pairs(lists, max_bits).distinct()
    long = stored(long, "long-lists")
    crowded = lists.join(long, ["at", "is"], "left_semi").select("bits").distinct()
    return (
        _pairs(lists.join(long, ["at", "is"], "left_anti"), max_bits)
        .unionByName(_pairs(_listed(crowded, FIVES), max_bits))
        .distinct()
    )


def near_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that links of close fingerprints reach from it, itself included.

    Null and empty texts have fingerprint zero and link like any other. Rows that repeat
    an id with other texts are linked through their texts alone. An empty table gives no
    rows. The columns ``keep`` of ``docs`` follow.
    """
    prints = stored(fingerprints(docs, shingle_words, keep), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    found = close_pairs(distinct.select("bits"), max_bits)
    links = (
        found.join(distinct.select(F.col("bits").alias("x"), F.col("first_id").alias("a")), "x")
        .join(distinct.select(F.col("bits").alias("y"), F.col("first_id").alias("b")), "y")
        .select("a", "b")
    )
    joined = distinct.join(components(links), F.col("first_id") == F.col("node"), "left")
    classes = joined.select("bits", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(classes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", *keep
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each group, with all its columns."""
    groups = near_groups(docs.select("doc_id", "text", F.xxhash64("text").alias("key")), keep=["key"])
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return drop_marked(docs, F.xxhash64(docs["text"]), groups.withColumn("kept", kept))


def simhash_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    return near_groups(documents(spark, folder))
