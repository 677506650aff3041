"""Finds and removes passages of test items in training documents.

A passage counts if it has a window of 10 consecutive words of an item, or a whole item of
fewer words. A suffix automaton of the items reads every document and tracks the longest
run of words that some item shares with it. Words are ASCII letters, digits and all
characters beyond ASCII, so marks and line breaks hide nothing.

The items are the small side, but their number has no limit: they are dealt to automata
of bounded size, built in parallel. Tasks hold a bounded number of them; more items than
that take more passes over the documents.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.llm.common import documents, stored, text_slices
from emberline.llm.phrase_automaton import Automaton, build, occurrences
from emberline.llm.tokens import find_words
from emberline.session import table_path

WINDOW_WORDS = 10
#: Bytes of items in one automaton, and automata that a pass over the documents uses.
AUTOMATON_BYTES = 2 << 20
AUTOMATA = 8
#: Documents with a larger share of words from items are dropped, not cut.
MAX_SHARE = 0.5

BETWEEN = np.ones(256, dtype=bool)
BETWEEN[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False


def item_automata(items: DataFrame, window: int = WINDOW_WORDS, automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """``automaton`` and ``item_ids`` (by the automaton's numbers) for parts of the items."""
    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // automaton_bytes

    def run(group: pa.Table) -> pa.Table:
        words = find_words(group.column("text"), lower=True, between=BETWEEN)
        made = build(np.split(words.hashes(), words.first[1:-1]), window)
        return pa.table({"automaton": pa.array([pickle.dumps(made)], pa.binary()), "item_ids": [group.column("item_id").to_pylist()]})

    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)).alias("part")
    return stored(rows.select(part, "*").groupBy("part").applyInArrow(run, "automaton binary, item_ids array<string>"), "item-automata")


SPANS = "array<struct<begin:int,end:int>>"


def _matched(rows: DataFrame, automata: list[tuple[Automaton, list[str]]], with_text: bool) -> DataFrame:
    """``row`` (and ``text``) of ``rows`` with ``n_words``, ``spans`` (begin and end of each stretch
    of words that windows cover) and ``items`` (ids of the items that these belong to). What
    earlier automata found stands in the same columns of ``rows`` and is added to."""
    own = rows.select("row", "text", "spans", "items")
    kinds = StructType([f for f in own.schema.fields if with_text or f.name != "text"]).add("n_words", "long")
    shared = rows.sparkSession.sparkContext.broadcast(automata)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = find_words(part.column("text"), lower=True, between=BETWEEN)
            hashes, owner = words.hashes(), words.owner()
            steps = np.zeros(len(hashes) + 1, dtype=np.int64)
            items = [set(x) for x in part.column("items").to_pylist()]
            for first, spans in zip(words.first, part.column("spans").to_pylist(), strict=False):
                for span in spans:
                    steps[first + span["begin"]] += 1
                    steps[first + span["end"]] -= 1
            for automaton, item_ids in shared.value:
                last, size, item = occurrences(automaton, hashes, words.first[:-1])
                np.add.at(steps, last - size + 1, 1)
                np.add.at(steps, last + 1, -1)
                for pair in np.unique(owner[last] * len(item_ids) + item).tolist():
                    items[pair // len(item_ids)].add(item_ids[pair % len(item_ids)])
            hit = np.concatenate([[False], np.cumsum(steps[:-1]) > 0, [False]])
            before, after, edge = hit[:-1], hit[1:], np.zeros(len(steps), dtype=bool)
            edge[words.first] = True
            begin, end = np.flatnonzero(after & (edge | ~before)), np.flatnonzero(before & (edge | ~after))
            home = words.first[owner[begin]]
            bounds = pa.array(np.searchsorted(begin, words.first).astype(np.int32))
            spans = pa.StructArray.from_arrays([pa.array((x - home).astype(np.int32)) for x in (begin, end)], ["begin", "end"])
            made = {
                "row": part.column("row"),
                "text": part.column("text"),
                "spans": pa.ListArray.from_arrays(bounds, spans),
                "items": pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                "n_words": pa.array(words.counts(), pa.int64()),
            }
            yield pa.record_batch([made[c] for c in kinds.names], names=kinds.names)

    return own.mapInArrow(run, kinds)


def _searched(docs: DataFrame, items: DataFrame, window: int, automaton_bytes: int, with_text: bool) -> DataFrame:
    """All columns of ``docs`` but the text as ``row``, and what ``_matched`` finds."""
    built = item_automata(items, window, automaton_bytes)
    left = built.count()
    automata = ((pickle.loads(r["automaton"]), r["item_ids"]) for r in built.toLocalIterator())
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    none = [F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items")]
    rows = docs.select(F.struct(*others).alias("row"), "text", *none)
    while left > AUTOMATA:
        rows = stored(_matched(rows, list(islice(automata, AUTOMATA)), True), "searched-documents")
        left -= AUTOMATA
    return _matched(rows, list(automata), with_text)


def _n_hit() -> Column:
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit`` (words in passages of items), ``items``
    (ids of the items, as strings in order) and ``contaminated``.

    ``items`` has ``item_id`` and ``text``; rows that repeat an id count as one item, and a null
    id is the empty one. A null or empty text has no words. Rows that repeat a document's
    id are searched by their own texts. Without items nothing is contaminated; an empty
    table of documents gives no rows.
    """
    found = _searched(docs.select("doc_id", "text"), items, window, automaton_bytes, False)
    return found.select("row.doc_id", "n_words", _n_hit().alias("n_hit"), "items", (F.size("spans") > 0).alias("contaminated"))


def _without(text: str, spans: list[dict]) -> str:
    words = find_words(pa.array([text]), lower=True, between=BETWEEN)
    raw, kept, at = text.encode(), [], 0
    for span in spans:
        kept.append(raw[at : words.starts[span["begin"]]])
        at = int(words.ends[span["end"] - 1])
    return b"".join([*kept, raw[at:]]).decode()


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, max_share: float = MAX_SHARE, automaton_bytes: int = AUTOMATON_BYTES
) -> DataFrame:
    """The documents, with all their columns, without the passages that items have too. One
    with more than ``max_share`` of its words in such passages is dropped as a whole.

    Odd rows are treated as in ``contamination``; a null text stays null.
    """

    @F.pandas_udf("string")
    def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_without(t, s) if len(s) else t for t, s in zip(texts, spans, strict=True)], dtype=object)

    found = _searched(docs, items, window, automaton_bytes, True).where(_n_hit() <= max_share * F.col("n_words"))
    text = without("text", "spans").alias("text")
    return found.select(*[text if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words within passages of the test items, with a digest of their ids."""
    found = contamination(documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))
    digest = F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest, "contaminated")
