"""Scores whole texts by a language model that learns from four documents in five.

The model is context-tree weighting over the bytes of a text's words in lower case, each
followed by one space, and an end mark. Every context that occurs in training is part of
it, so it grows with the texts and lies in parts by the last bytes of its contexts. For
comparison each text also gets the score of its words drawn one by one by their frequency
in training. Frequent words and frequent bytes after a context, whose number is limited,
are known to every task; the others meet their counts or scores in a join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import context_tree
from emberline.llm.common import documents, stored, text_slices
from emberline.llm.tokens import IS_SPACE, TO_LOWER, WORD_BASE, Words, find_words, text_bytes

#: A gram (a byte and the context before it) is known to every task if it is at least this
#: share of all: two million at most.
GRAM_SHARE = 1 / (1 << 21)
#: Distinct grams in a part of the model, and grams of training for each part at most.
PART_GRAMS, PART_BYTES = 1 << 19, 1 << 26
#: Grams whose branches are worked on at once, if they belong to more than one branch.
BRANCH_GRAMS = 1 << 17
#: Grams of texts that meet a part of the model at once, about.
CELL_GRAMS = 1 << 23
#: A word is known to every task if it is at least this share of all words: a million at most.
WORD_SHARE = 1 / (1 << 20)
#: Distinct keys that a task counts before it sends them on.
TALLY_KEYS = 1_500_000

_END = b" \0 "
_END_HASH = 1
#: Set in the keys of words, so that they are below zero and those of grams are not.
_WORD_SIGN = np.int64(-(1 << 63))


class Tally:
    """Counts of 64-bit keys, kept as arrays."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def add(self, keys: np.ndarray, times: int = 1) -> None:
        """Counts each key ``times`` times; with 0 it is only listed."""
        found, counts = np.unique(keys, return_counts=True)
        self.parts.append((found, counts * times))
        self.held += len(found)

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        keys, which = np.unique(np.concatenate([k for k, _ in self.parts]), return_inverse=True)
        counts = np.bincount(which, weights=np.concatenate([n for _, n in self.parts])).astype(np.int64)
        self.parts, self.held = [(keys, counts)], len(keys)
        return keys, counts


def _words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words with their keys, the end mark among them."""
    words = find_words(texts, lower=True, tail=_END)
    hashes = words.hashes().view(np.int64)
    hashes[words.first[1:] - 1] = _END_HASH
    return words, hashes | _WORD_SIGN


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The grams of the bytes to model, and where each text begins there."""
    data, begins = text_bytes(texts, _END)
    space = IS_SPACE[data]
    keep = ~space
    keep[1:] |= keep[:-1]
    place = np.concatenate([[0], np.cumsum(keep)])
    stream = np.where(space, np.uint8(0x20), TO_LOWER[data])[keep]
    return context_tree.grams(stream, place[begins[:-1]]), place[begins]


def training_counts(docs: DataFrame) -> DataFrame:
    """``key, n``: how often each word (keys below zero) and gram occurs in the texts that are
    not ``held_out``. Grams of held-out texts alone are there with a count of 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = {"word": Tally(), "gram": Tally()}

        def sent(kind: str) -> Iterator[pa.RecordBatch]:
            keys, counts = tallies[kind].merge()
            tallies[kind] = Tally()
            for at in range(0, len(keys), 1 << 18):
                yield pa.record_batch([pa.array(x[at : at + (1 << 18)]) for x in (keys, counts)], names=["key", "n"])

        for part in text_slices(batches):
            held_out = part.column("held_out")
            training = part.column("text").filter(pc.invert(held_out))
            if len(training):
                tallies["word"].add(_words(training)[1])
                tallies["gram"].add(_grams(training)[0])
            if len(training) < len(part):
                tallies["gram"].add(_grams(part.column("text").filter(held_out))[0], times=0)
            for kind, tally in tallies.items():
                if tally.held > TALLY_KEYS and len(tally.merge()[0]) > TALLY_KEYS // 2:
                    yield from sent(kind)
        for kind in tallies:
            yield from sent(kind)

    return docs.select("text", "held_out").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


_SPREAD = 0x9E3779B1


def _packed(values: np.ndarray) -> bytes:
    """Numbers as bytes, all lowest bytes first, which compresses well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, dtype=np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys >> context_tree.BRANCH_SHIFT) * _SPREAD >> 16) % parts


def gram_scores(grams: DataFrame, total: int, parts: int) -> DataFrame:
    """The model of counted ``key, n``: ``part, frequent, size, met, keys, scores``, where the
    last two are packed grams, ascending, and log10 of their bytes' probabilities. Rows marked
    ``frequent`` repeat the frequent grams of the others. ``size`` is the number of grams in a
    row, and ``met`` how often training met those that are not frequent."""

    def branches(group: pa.Table) -> pa.Table:
        keys, counts = group.column("key").to_numpy(), group.column("n").to_numpy()
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        branch = keys >> context_tree.BRANCH_SHIFT
        begins = np.flatnonzero(np.concatenate([[True], branch[1:] != branch[:-1]]))
        # Each run of branches begins with the first one beyond a multiple of the wished size.
        cuts = np.append(begins[np.unique(begins // BRANCH_GRAMS, return_index=True)[1]], len(keys))
        runs = list(zip(cuts[:-1], cuts[1:], strict=True))
        return pa.table(
            {
                "part": pa.array(_part_of(keys[cuts[:-1]], parts).astype(np.int32)),
                "keys": pa.array([_packed(keys[a:b]) for a, b in runs], pa.binary()),
                "counts": pa.array([_packed(counts[a:b]) for a, b in runs], pa.binary()),
            }
        )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for batch in batches:
            for part, keys, counts in zip(*(batch.column(c) for c in ("part", "keys", "counts")), strict=True):
                yield part.as_py(), _unpacked(keys.as_py(), np.int64), _unpacked(counts.as_py(), np.int64)

    def trunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, counts in read(batches):
            added = context_tree.Branches(keys, counts).trunk()
            yield pa.record_batch([pa.array(x) for x in added], names=["place", "total", "ones", "split"])

    part = F.shiftright(F.shiftright("key", context_tree.BRANCH_SHIFT) * F.lit(_SPREAD), 16) % parts
    tree = stored(
        grams.select(part.alias("part"), "key", "n").groupBy("part").applyInArrow(branches, "part int, keys binary, counts binary"),
        "context-tree",
    )
    sums = tree.mapInArrow(trunk, "place long, total double, ones double, split double").groupBy("place")
    added = sums.agg(*[F.sum(c).alias(c) for c in ("total", "ones", "split")]).toArrow()
    shared = grams.sparkSession.sparkContext.broadcast(context_tree.fit_trunk(*(c.to_numpy() for c in added.columns)))
    often = max(1, total * GRAM_SHARE)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, keys, counts in read(batches):
            scores = context_tree.Branches(keys, counts).scores(shared.value)
            both = [counts >= often, np.full(len(keys), True)]
            columns = [
                pa.array([part, part], pa.int32()),
                pa.array([True, False]),
                pa.array([int(x.sum()) for x in both], pa.int64()),
                pa.array([0, int(counts[~both[0]].sum())], pa.int64()),
                pa.array([_packed(keys[x]) for x in both], pa.binary()),
                pa.array([_packed(scores[x]) for x in both], pa.binary()),
            ]
            yield pa.record_batch(columns, names=["part", "frequent", "size", "met", "keys", "scores"])

    return stored(tree.mapInArrow(score, "part int, frequent boolean, size long, met long, keys binary, scores binary"), "gram-scores")


class Cells:
    """How texts and model meet in groups of bounded size, whatever part is large.

    A part of the model with many grams is split by one more byte of the contexts into
    ``bins``. If texts have many grams of a part, they are dealt to several ``cells``, each of
    which gets the part's bins whole.
    """

    def __init__(self, model: DataFrame, parts: int):
        sums = model.where("not frequent").groupBy("part").agg(F.sum("size").alias("size"), F.sum("met").alias("met")).toArrow()
        part = sums.column("part").to_numpy()
        bins, self.cells = np.ones(parts, dtype=np.int64), np.ones(parts, dtype=np.int64)
        bins[part] += np.minimum(sums.column("size").to_numpy() // (4 * PART_GRAMS), (1 << context_tree.CLASS_BITS) - 1)
        # One text in five is held out, and not counted.
        self.cells[part] += sums.column("met").to_numpy() * 5 // 4 // CELL_GRAMS
        self.parts, self.bins, self.first = parts, bins, np.cumsum(bins) - bins
        self.part = np.repeat(np.arange(parts), bins)

    def bin_of(self, keys: np.ndarray) -> np.ndarray:
        part = _part_of(keys, self.parts)
        return self.first[part] + (keys >> (context_tree.BRANCH_SHIFT - context_tree.CLASS_BITS)) % (1 << context_tree.CLASS_BITS) % self.bins[part]


def _table_of(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Grams, ascending, and their scores, from packed rows."""
    keys, scores = (
        np.concatenate([np.empty(0, kind), *(_unpacked(x.as_py(), kind) for x in rows.column(c))])
        for c, kind in (("keys", np.int64), ("scores", np.float64))
    )
    order = np.argsort(keys)
    return keys[order], scores[order]


class Lookup:
    """Scores of frequent grams, one at most in each slot. A gram without a slot is not known."""

    def __init__(self, keys: np.ndarray, scores: np.ndarray):
        self.bits = max(1, 2 * len(keys)).bit_length()
        self.keys, self.scores = np.full(1 << self.bits, -1), np.zeros(1 << self.bits)
        self.keys[self._slots(keys)] = keys
        own = self.keys[self._slots(keys)] == keys
        self.scores[self._slots(keys[own])] = scores[own]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(WORD_BASE) >> np.uint64(64 - self.bits)).view(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each gram is known, and its score or 0."""
        slots = self._slots(keys)
        known = self.keys[slots] == keys
        return known, np.where(known, self.scores[slots], 0.0)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each run of equal values begins and ends, and its value."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    begins = np.concatenate([[0], changes]) if len(values) else changes
    return begins, np.append(begins, len(values))[1:], values[begins]


def _by_bin(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """An order by bin that leaves equals as they are; where each bin begins and ends in it,
    and the bins."""
    small = bins.astype(np.uint16) if bins.max(initial=0) < 1 << 16 else bins  # sorted in linear time
    order = np.argsort(small, kind="stable")
    return order, *_runs(bins[order])


def model_scores(docs: DataFrame, model: DataFrame, parts: int) -> DataFrame:
    """``doc_id, text_key, score``: log10 of each text's probability, one row for equal rows."""
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(Lookup(*_table_of(model.where("frequent").select("keys", "scores").toArrow())))
    dealt = context.broadcast(Cells(model, parts))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What frequent grams give to each text, and the other grams by parts of the model."""
        for batch in text_slices(batches):
            found, begins = _grams(batch.column("text"))
            known, scores = shared.value.find(found)
            sums = np.add.reduceat(scores, begins[:-1])
            ids, text_keys = batch.column("doc_id"), batch.column("text_key")
            left = np.flatnonzero(~known)
            owner = np.searchsorted(begins, left, side="right") - 1
            distinct, which = np.unique(found[left], return_inverse=True)
            bin_of = dealt.value.bin_of(distinct)
            listed, list_begins, list_ends, _ = _by_bin(bin_of)
            place = np.empty(len(distinct), dtype=np.uint32)  # of each gram in its bin's list
            place[listed] = np.arange(len(distinct)) - np.repeat(list_begins, list_ends - list_begins)
            order, *bins = _by_bin(bin_of[which])
            # Any number that spreads the slices will do, if it comes out the same again.
            spread = zlib.crc32(f"{ids[0]} {text_keys[0]} {len(found)}".encode())
            anywhere = spread % len(dealt.value.part)
            rows = [(anywhere, spread % dealt.value.cells[dealt.value.part[anywhere]], ids, text_keys, _packed(sums), b"", b"", b"")]
            for begin, end, bin_, list_begin, list_end in zip(*bins, list_begins, list_ends, strict=True):
                at, own = order[begin:end], listed[list_begin:list_end]
                text_begins, text_ends, texts = _runs(owner[at])
                of = pa.array(texts)
                cell = spread % dealt.value.cells[dealt.value.part[bin_]]
                rows.append((bin_, cell, ids.take(of), text_keys.take(of), b"", _packed(distinct[own]), _packed(place[which[at]]), _packed((text_ends - text_begins).astype(np.uint32))))
            for bin_, cell, *lists, sums_, keys, index, sizes in rows:
                columns = [pa.array([bin_], pa.int32()), pa.array([cell], pa.int32())]
                columns += [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]
                columns += [pa.array([x], pa.binary()) for x in (sums_, keys, index, sizes)]
                yield pa.record_batch(columns, names=["bin", "cell", "doc_ids", "text_keys", "sums", "keys", "index", "sizes"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The model by bins, once for each cell that meets them."""
        for batch in batches:
            for part, keys, scores in zip(*(batch.column(c) for c in ("part", "keys", "scores")), strict=True):
                keys, scores = _unpacked(keys.as_py(), np.int64), _unpacked(scores.as_py(), np.float64)
                cells = int(dealt.value.cells[part.as_py()])
                order, *bins = _by_bin(dealt.value.bin_of(keys))
                for begin, end, bin_ in zip(*bins, strict=True):
                    at = order[begin:end]
                    columns = [pa.array([bin_] * cells, pa.int32()), pa.array(range(cells), pa.int32())]
                    columns += [pa.array([x] * cells, pa.binary()) for x in (_packed(keys[at]), _packed(scores[at]))]
                    yield pa.record_batch(columns, names=["bin", "cell", "keys", "scores"])

    def meet(texts: pa.Table, scored: pa.Table) -> pa.Table:
        own, scores = _table_of(scored)
        sums, rows = [np.empty(0)], [np.empty(0, dtype=np.int64)]
        for known, keys, index, sizes in zip(*(texts.column(c) for c in ("sums", "keys", "index", "sizes")), strict=True):
            if known.as_py():
                sums.append(_unpacked(known.as_py(), np.float64))
                rows.append(np.ones(len(sums[-1]), dtype=np.int64))
                continue
            found = scores[np.searchsorted(own, _unpacked(keys.as_py(), np.int64))]
            many = _unpacked(sizes.as_py(), np.uint32).astype(np.int64)
            sums.append(np.add.reduceat(found[_unpacked(index.as_py(), np.uint32)], np.cumsum(many) - many))
            rows.append(np.zeros(len(many), dtype=np.int64))
        lists = [pc.list_flatten(texts.column(c)) for c in ("doc_ids", "text_keys")]
        return pa.table([*lists, pa.array(np.concatenate(sums)), pa.array(np.concatenate(rows))], names=["doc_id", "text_key", "score", "rows"])

    kinds = "bin int, cell int, doc_ids array<long>, text_keys array<long>, sums binary, keys binary, index binary, sizes binary"
    rest = model.where("not frequent").select("part", "keys", "scores").mapInArrow(deal, "bin int, cell int, keys binary, scores binary")
    met = docs.mapInArrow(split, kinds).groupBy("bin", "cell").cogroup(rest.groupBy("bin", "cell"))
    return (
        met.applyInArrow(meet, "doc_id long, text_key long, score double, rows long")
        .groupBy("doc_id", "text_key")
        .agg((F.sum("score") / F.sum("rows")).alias("score"))
    )


def _held_out(doc_id: str) -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 1, F.lit(False))


def score_texts(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score``; the scores are log10 of a text's probability.

    Documents are held out of training if the CRC-32 of their id as text leaves 1 when
    divided by 5. A null or empty text is the end mark alone. Rows that repeat an id are
    scored by their own texts. Without training texts every next byte is equally likely.
    An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = stored(training_counts(docs.withColumn("held_out", _held_out("doc_id"))), "training-counts")
    is_word = F.col("key") < 0
    totals = {r["word"]: (r["total"], r["kinds"]) for r in counts.groupBy(is_word.alias("word")).agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).collect()}
    tokens, vocabulary = totals.get(True, (0, 0))
    grams, distinct_grams = totals.get(False, (0, 0))
    parts = 1 + max(distinct_grams // PART_GRAMS, grams // PART_BYTES)
    model = gram_scores(counts.where(~is_word), grams, parts)
    words = counts.where(is_word).select(F.col("key").alias("word"), "n")
    frequent = words.where(F.col("n") >= tokens * WORD_SHARE).toArrow()
    order = np.argsort(frequent.column("word").to_numpy())
    known_words, known_counts = frequent.column("word").to_numpy()[order], frequent.column("n").to_numpy()[order]
    shared = docs.sparkSession.sparkContext.broadcast((known_words, known_counts))
    unit = float(np.log10(tokens + 0.5 * (vocabulary + 1)))

    def lookup(hashes: np.ndarray) -> np.ndarray:
        """How often each word occurs in training; 0 if it is not among the frequent ones."""
        own, n = shared.value
        if not len(own):
            return np.zeros(len(hashes), dtype=np.int64)
        place = np.minimum(np.searchsorted(own, hashes), len(own) - 1)
        return np.where(own[place] == hashes, n[place], 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found, hashes = _words(part.column("text"))
            distinct, which = np.unique(hashes, return_inverse=True)
            n = lookup(distinct)[which]
            first = found.first[:-1]
            columns = [
                part.column("doc_id"),
                part.column("text_key"),
                pa.array(found.counts()),
                pa.array(np.add.reduceat((n > 0).astype(np.int64), first)),
                pa.array(np.add.reduceat(np.log10(n + 0.5) - unit, first)),
            ]
            yield pa.record_batch(columns, names=["doc_id", "text_key", "n_tokens", "frequent", "base"])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = find_words(part.column("text"), lower=True)
            distinct, which = np.unique(found.hashes().view(np.int64) | _WORD_SIGN, return_inverse=True)
            left = np.flatnonzero((lookup(distinct) == 0)[which])
            owner = found.owner()[left]
            columns = [
                pa.array(distinct[which[left]]),
                part.column("doc_id").take(pa.array(owner)),
                part.column("text_key").take(pa.array(owner)),
            ]
            yield pa.record_batch(columns, names=["word", "doc_id", "text_key"])

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    scored = keyed.mapInArrow(run, "doc_id long, text_key long, n_tokens long, frequent long, base double")
    others = (
        keyed.mapInArrow(rare, "word long, doc_id long, text_key long")
        .join(words.where(F.col("n") < tokens * WORD_SHARE), "word", "left")
        .groupBy("doc_id", "text_key")
        .agg(
            F.count("*").alias("met"),
            F.count("n").alias("known"),
            F.sum(F.log10((F.col("n") + 0.5) / 0.5)).alias("gain"),
        )
    )
    # Equal rows that repeat an id share one row of ``others``; each takes its part of it.
    part = (F.col("n_tokens") - F.col("frequent")) / F.col("met")
    joined = scored
    for more, kind in ((others, "left"), (model_scores(keyed, model, parts), "inner")):
        more = more.withColumnsRenamed({"doc_id": "other_id", "text_key": "other_key"})
        same = F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("text_key") == F.col("other_key"))
        joined = joined.join(more, same, kind).drop("other_id", "other_key")
    return joined.select(
        "doc_id",
        _held_out("doc_id").alias("held_out"),
        "n_tokens",
        (F.col("frequent") + F.coalesce(F.round(F.col("known") * part), F.lit(0))).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce(F.col("gain") * part, F.lit(0.0))).alias("base_score"),
        "score",
    )


def lm_scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's scores by the model and by its words' frequencies."""
    return score_texts(documents(spark, folder))
