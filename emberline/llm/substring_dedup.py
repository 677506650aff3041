"""Removal of passages that an earlier document holds as well.

A passage counts from a window of 13 consecutive words on. A window of a document is
repeated if a document with a smaller id has the same words in a row; every word that a
repeated window covers is removed.

Most windows occur once, so they are not sent anywhere: each window first names an anchor,
the run of 7 words within it with the smallest hash. Equal windows name equal anchors, and
neighbouring windows mostly share theirs. Anchors that only one document has rule out
their windows. The others are noted in a bitmap of limited size, which every task gets; it
may let through windows in vain, and never holds one back. What remains is decided by the
windows' own hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.common import documents, free_name, stored, text_slices
from emberline.llm.exact_dedup import one_spaced
from emberline.llm.tokens import Words, find_words, window_hashes

WINDOW_WORDS = 13
ANCHOR_WORDS = 7
#: Bits of the largest bitmap: 64 MB. A fuller bitmap only lets more windows through.
MAX_BITMAP_BITS = 29
#: Windows that occur more often than this, and in more than one of so many that are shared,
#: are known to every task.
COMMON, COMMON_SHARE = 10_000, 10_000


def _anchored(words: Words, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and anchor of each window."""
    hashes = words.hashes()
    first, found = window_hashes(words, hashes, window)
    if not len(first):
        return first, found, found
    _, runs = window_hashes(Words(words.data, words.starts, words.ends, np.array([0, len(hashes)])), hashes, anchor)
    least = np.lib.stride_tricks.sliding_window_view(runs, window - anchor + 1).min(axis=1)
    return first, found, least[first]


def shared_anchors(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """``hash`` of each anchor that occurs in more than one document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = find_words(part.column("text"))
            first, _, anchors = _anchored(words, window, anchor)
            owner = words.owner()[first]
            new = np.ones(len(first), dtype=bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
            ids = part.column("doc_id").take(pa.array(owner[new]))
            yield pa.record_batch([pa.array(anchors[new].view(np.int64)), ids], names=["hash", "doc_id"])

    found = docs.select("doc_id", "text").mapInArrow(run, "hash long, doc_id long")
    ranges = found.groupBy("hash").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    return ranges.where("least < most").select("hash")


class Noted:
    """A set of 64-bit hashes as a bitmap over their lowest bits."""

    def __init__(self, hashes: DataFrame):
        """``hashes`` has one column, ``hash``, of signed numbers."""
        self.bits = min(MAX_BITMAP_BITS, max(15, (16 * hashes.count()).bit_length()))
        low = F.col("hash").bitwiseAND(F.lit((1 << self.bits) - 1))
        parts = hashes.select(low.alias("at")).groupBy(F.shiftright("at", 15).alias("part"))
        rows = parts.agg(F.bitmap_construct_agg(F.col("at").bitwiseAND(F.lit(32767))).alias("bits")).toLocalIterator()
        bitmap = np.zeros((1 << (self.bits - 15), 4096), dtype=np.uint8)
        for row in rows:
            bitmap[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
        self.bitmap = bitmap.reshape(-1)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where hashes stand that are in the set, and few others."""
        low = (hashes & np.uint64((1 << self.bits) - 1)).astype(np.int64)
        return np.flatnonzero(self.bitmap[low >> 3] >> (low & 7).astype(np.uint8) & 1)


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """``doc_id, text_key, first_word`` of each window that a document with a smaller id has as
    well. ``text_key`` of ``docs`` tells apart rows that share an id."""
    noted = docs.sparkSession.sparkContext.broadcast(Noted(stored(shared_anchors(docs, window, anchor), "shared-anchors")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = find_words(part.column("text"))
            first, found, anchors = _anchored(words, window, anchor)
            near = noted.value.places(anchors)
            owner = words.owner()[first[near]]
            columns = [
                pa.array(found[near].view(np.int64)),
                *(part.column(c).take(pa.array(owner)) for c in ("doc_id", "text_key")),
                pa.array((first[near] - words.first[owner]).astype(np.int32)),
            ]
            yield pa.record_batch(columns, names=["hash", "doc_id", "text_key", "first_word"])

    own = docs.select("doc_id", "text_key", "text")
    found = own.mapInArrow(run, "hash long, doc_id long, text_key long, first_word int")
    ranges = found.groupBy("hash").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count("*").alias("n"))
    firsts = stored(ranges.where("least < most").select("hash", "least", "n"), "first-windows")
    total = firsts.agg(F.sum("n")).first()[0] or 0
    common = F.col("n") > max(COMMON, total // COMMON_SHARE)
    often = firsts.where(common).select("hash", F.col("least").alias("common_least"))  # fewer than COMMON_SHARE rows
    if often.isEmpty():
        return found.join(firsts.drop("n"), "hash").where("doc_id > least").select("doc_id", "text_key", "first_word")
    # Common windows have their answer already; in the join they match nothing and are spread.
    met = found.join(F.broadcast(often), "hash", "left").withColumns(
        {
            "settled": F.col("common_least").isNotNull(),
            "hash": F.when(F.col("common_least").isNull(), F.col("hash")).otherwise(F.xxhash64("text_key", "first_word", "doc_id")),
        }
    )
    others = firsts.where(~common).select("hash", "least", F.lit(False).alias("settled"))
    earliest = F.coalesce("common_least", "least")
    return met.join(others, ["hash", "settled"], "left").where(F.col("doc_id") > earliest).select("doc_id", "text_key", "first_word")


def _cut(text: str, repeats: np.ndarray, window: int) -> tuple[int, int, str]:
    """Counts of words and of removed words, and the text without the latter. What stays in
    one stretch keeps its white space; a line break stands for each passage cut out."""
    words = find_words(pa.array([text]))
    n = len(words.starts)
    steps = np.zeros(n + window + 1, dtype=np.int64)
    np.add.at(steps, repeats, 1)
    np.add.at(steps, repeats + window, -1)
    stays = np.concatenate([[False], np.cumsum(steps)[:n] == 0, [False]])
    edges = np.flatnonzero(stays[1:] != stays[:-1])
    raw = words.data.tobytes()
    parts = [raw[words.starts[a] : words.ends[b - 1]] for a, b in zip(edges[::2], edges[1::2], strict=True)]
    return n, n - int(stays.sum()), b"\n".join(parts).decode()


def _with_cut(docs: DataFrame, name: str, window: int, anchor: int) -> DataFrame:
    """``docs`` with one more column ``name``: ``n_words, n_removed`` and the ``text`` left."""
    text_key = F.xxhash64(docs["text"])
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key.alias("text_key"))
    marked_id, marked_key, places = (free_name(docs, c) for c in ("marked_id", "marked_key", "places"))
    marks = (
        repeated_windows(own, window, anchor)
        .groupBy(F.col("doc_id").alias(marked_id), F.col("text_key").alias(marked_key))
        .agg(F.sort_array(F.collect_set("first_word")).alias(places))
    )

    @F.arrow_udf("n_words long, n_removed long, text string")
    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = []
        for text, at in zip(texts, repeats, strict=True):
            text = text.as_py()
            if at.is_valid:
                rows.append(_cut(text or "", at.values.to_numpy().astype(np.int64), window))
            else:
                rows.append((len((text or "").encode().split()), 0, text))
        columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.string()))]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "text"])

    joined = docs.join(marks, (docs["doc_id"] == F.col(marked_id)) & (text_key == F.col(marked_key)), "left")
    return joined.withColumn(name, cut("text", places)).drop(marked_id, marked_key, places)


def strip_repeats(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Every document with all its columns, its text without repeated passages, and two more
    columns: ``n_words`` and ``n_removed``, its words before and those removed. Columns that
    had these names are replaced.

    A null text has no words and stays null; a text that is repeated as a whole becomes
    empty. Rows that share an id count as one document, which repeats nothing of itself, and
    each loses what earlier documents have of its own text. An empty table gives no rows.
    """
    name = free_name(docs, "cut")
    others = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    return _with_cut(docs, name, window, anchor).select(
        *[F.col(f"`{name}`.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in others],
        F.col(f"`{name}`.n_words"),
        F.col(f"`{name}`.n_removed"),
    )


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages, with the columns they had. ``n_chars``, where
    there is one, is the new length of the text."""
    name = free_name(docs, "cut")
    text = F.col(f"`{name}`.text")
    new = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    found = _with_cut(docs, name, WINDOW_WORDS, ANCHOR_WORDS)
    return found.select(*[new[c].alias(c) if c in new else F.col(f"`{c}`") for c in docs.columns])


def substring_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's count of words and of removed words, with a digest of what stays."""
    stripped = strip_repeats(documents(spark, folder).select("doc_id", "text"))
    words = F.btrim(one_spaced(F.col("text")))
    return stripped.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
