"""Packing of encoded documents into training sequences of balanced attention cost.

A document's ids and one end id are cut where a sequence is full. Whole sequences are done
at once; the rests, one a document at most, are dealt evenly to groups, and within a group
they are placed longest first, each in the sequence of the lowest cost that has room. The
cost of a sequence is linear in its ids and quadratic in the length of each piece, as is
that of attention. A rest that fits nowhere whole is cut over the room that is left, so a
group wastes less than one sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.bpe import encoder, vocabulary
from emberline.llm.common import documents, stored, text_slices

SEQUENCE_TOKENS = 1024
#: Ids in a group of rests that one task packs.
GROUP_TOKENS = 1 << 20
#: Attention cost of a pair of ids of one piece, against that of an id.
PAIR_COST = 1 / 1024

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def cut_documents(docs: DataFrame, vocab: str, size: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``size`` ids of every document: ``doc_id, start, length, doc_tokens,
    ids`` (binary: little-endian unsigned 32-bit). A null or empty text is the end id alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], dtype="<u4")
        for part in text_slices(batches):
            rows = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder(vocab).encode(part.column("text").to_pylist()), strict=True):
                ids = np.concatenate([ids, end]).astype("<u4")
                rows += [(doc_id, at, min(size, len(ids) - at), len(ids), ids[at : at + size].tobytes()) for at in range(0, len(ids), size)]
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                names=["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def place(lengths: list[int], size: int, pair_cost: float = PAIR_COST) -> list[tuple[int, int, int, int, int]]:
    """Places pieces, given longest first, in as few sequences as can hold them.

    Returns ``(piece, begin, length, sequence, offset)``; a piece has several rows if cut.
    """
    count = -(-sum(lengths) // size)
    cost, room = np.zeros(count), np.full(count, size)
    placed = []

    def put(piece: int, begin: int, length: int, at: int) -> None:
        placed.append((piece, begin, length, at, int(size - room[at])))
        room[at] -= length
        cost[at] += length + pair_cost * length * length

    for piece, length in enumerate(lengths):
        at = int(np.argmin(np.where(room >= length, cost, np.inf)))
        if room[at] >= length:
            put(piece, 0, length, at)
            continue
        begin = 0
        while begin < length:
            at = int(np.argmax(room))
            part = min(length - begin, int(room[at]))
            put(piece, begin, part, at)
            begin += part
    return placed


def pack(docs: DataFrame, vocab: str, size: int = SEQUENCE_TOKENS, end_id: int = 0, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Every piece with its place: ``doc_id, start, length, doc_tokens, ids, sequence_id,
    offset``. Each id of each document lies in exactly one piece.

    Rows that repeat an id are packed as documents of their own. An empty table gives no
    rows.
    """
    pieces = stored(cut_documents(docs, vocab, size, end_id), "pieces")
    full = pieces.where(F.col("length") == size).select(
        "*", (F.monotonically_increasing_id() * 2).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    rests = pieces.where(F.col("length") < size)
    tokens = rests.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(tokens / group_tokens))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        rows = pd.DataFrame(place(group["length"].tolist(), size), columns=["piece", "begin", "length", "sequence", "offset"])
        found = group.loc[rows["piece"], ["doc_id", "start", "doc_tokens", "ids"]].reset_index(drop=True)
        found["ids"] = [x[4 * a : 4 * (a + n)] for x, a, n in zip(found["ids"], rows["begin"], rows["length"], strict=True)]
        found["start"] += rows["begin"]
        found["length"], found["offset"] = rows["length"], rows["offset"]
        found["sequence_id"] = ((int(group["group"].iloc[0]) << 32) + rows["sequence"]) * 2 + 1
        return found

    packed = (
        rests.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
        .groupBy("group")
        .applyInPandas(run, f"{PIECES}, sequence_id long, offset long")
    )
    return full.unionByName(packed)


def packing_digest(docs: DataFrame, vocab: str) -> DataFrame:
    """The places of all pieces, with a checksum instead of their ids."""
    return pack(docs, vocab).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut and packed into sequences of 1024 ids."""
    return packing_digest(documents(spark, folder), vocabulary("byte_bpe_50k.json"))
