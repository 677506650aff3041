"""Fill-in-the-middle training texts, and the way back.

A text is cut twice between tokens (runs of letters, or single other characters) into
prefix, middle and suffix, and written with its middle last, so that a model that reads
from left to right learns to fill gaps. Form ``psm`` has the prefix first, ``spm`` the
suffix; some texts stay ``plain``.

All texts of a batch lie in one byte buffer. Each part of a text moves as a whole, so the
distances by which bytes move change only where parts begin: a difference array holds
the changes, its running sum gives every byte its new place, and one scatter writes all
outputs. The same distances, taken from an output's marks, gather the text again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.llm.common import documents, text_slices
from emberline.llm.tokens import text_bytes

PREFIX, SUFFIX, MIDDLE = (np.frombuffer(m, dtype=np.uint8) for m in (b"<P>", b"<S>", b"<M>"))
MARK = len(PREFIX)
#: Texts in a hundred that stay plain, and of the others those in a hundred with the suffix first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _places(starts: np.ndarray, distances: np.ndarray, size: int) -> np.ndarray:
    """Where each of ``size`` bytes goes if the part from ``starts[i]`` on moves by
    ``distances[i]``; parts are in order and may be empty."""
    changes = np.zeros(size + 1, dtype=np.int64)
    np.add.at(changes, starts, np.diff(distances, prepend=0))
    return np.cumsum(changes[:size]) + np.arange(size)


def _marks(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each mark that lies within one text: its place and the text's number."""
    if len(data) < MARK:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    letter = data[1:-1]
    at = np.flatnonzero((data[:-2] == PREFIX[0]) & (data[2:] == PREFIX[2]) & np.isin(letter, [PREFIX[1], SUFFIX[1], MIDDLE[1]]))
    owner = np.searchsorted(begins, at, side="right") - 1
    whole = at + MARK <= begins[owner + 1]
    return at[whole], owner[whole]


def _strings(data: np.ndarray, begins: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(begins) - 1, pa.py_buffer(begins.astype(np.int32)), pa.py_buffer(data))


def _numbers(doc_ids: list[int | None], seed: int) -> np.ndarray:
    """Four unsigned 32-bit numbers for each id, from its hash."""
    digests = b"".join(sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in doc_ids)
    return np.frombuffer(digests, dtype=">u4").astype(np.int64).reshape(-1, 4).T


def _transform(doc_ids: list[int | None], texts: pa.Array, seed: int, plain_percent: int, suffix_first_percent: int) -> list[pa.Array]:
    data, begins = text_bytes(texts, b"")
    begin, end = begins[:-1], begins[1:]
    char = (data & 0xC0) != 0x80
    letter = _IS_LETTER[data]
    token = char.copy()
    token[1:] &= ~(letter[1:] & letter[:-1])
    token[begin[begin < end]] = True
    tokens = np.append(np.flatnonzero(token), len(data))
    first = np.searchsorted(tokens, begins)
    n = np.diff(first)

    h1, h2, h3, h4 = _numbers(doc_ids, seed)
    one, two = tokens[first[:-1] + h1 % (n + 1)], tokens[first[:-1] + h2 % (n + 1)]
    cut, resume = np.minimum(one, two), np.maximum(one, two)
    plain = (n == 0) | (h3 % 100 >= 100 - plain_percent)
    plain[_marks(data, begins)[1]] = True
    suffix_first = ~plain & (h4 % 100 < suffix_first_percent)

    before, middle, after = cut - begin, resume - cut, end - resume
    out_begins = np.concatenate([[0], np.cumsum(end - begin + np.where(plain, 0, 3 * MARK))])
    at = out_begins[:-1]
    to_prefix = at + MARK + np.where(suffix_first, after + MARK, 0)
    to_suffix = at + MARK + np.where(suffix_first, 0, before + MARK)
    to_middle = at + 3 * MARK + before + after
    moves = [np.where(plain, at - begin, to - own) for to, own in ((to_prefix, begin), (to_middle, cut), (to_suffix, resume))]
    out = np.empty(out_begins[-1], dtype=np.uint8)
    out[_places(np.stack([begin, cut, resume], axis=1).ravel(), np.stack(moves, axis=1).ravel(), len(data))] = data
    for place, mark in ((to_prefix, PREFIX), (to_suffix, SUFFIX), (to_middle, MIDDLE)):
        out[(place[~plain] - MARK)[:, None] + np.arange(MARK)] = mark

    chars = np.concatenate([[0], np.cumsum(char)])
    form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))
    return [
        pa.array(n, pa.int64()),
        pa.array(form.tolist(), pa.string()),
        pa.array(chars[cut] - chars[begin], pa.int64(), mask=plain),
        pa.array(chars[resume] - chars[cut], pa.int64(), mask=plain),
        _strings(out, out_begins),
    ]


def _restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    data, begins = text_bytes(outputs, b"")
    form = np.array([f or "plain" for f in forms.to_pylist()])
    moved = np.flatnonzero(form != "plain")
    at, owner = _marks(data, begins)
    marked = form[owner] != "plain"
    if not np.array_equal(owner[marked], np.repeat(moved, 3)):
        raise ValueError("a text that is not plain needs one mark for each of its parts")
    cuts = at[marked].reshape(-1, 3)
    begin, end = begins[moved], begins[moved + 1]
    lengths = np.stack([cuts[:, 1] - cuts[:, 0], cuts[:, 2] - cuts[:, 1], end - cuts[:, 2]], axis=1) - MARK
    sizes = np.diff(begins)
    sizes[moved] -= 3 * MARK
    text_begins = np.concatenate([[0], np.cumsum(sizes)])

    suffix_first = (form[moved] == "spm").astype(np.int64)
    row = np.arange(len(moved))
    home = text_begins[moved]
    starts, distances = np.repeat(text_begins[:-1, None], 3, axis=1), np.repeat((begins[:-1] - text_begins[:-1])[:, None], 3, axis=1)
    before, middle = lengths[row, suffix_first], lengths[:, 2]
    starts[moved] = np.stack([home, home + before, home + before + middle], axis=1)
    distances[moved] = np.stack([cuts[row, suffix_first], cuts[:, 2], cuts[row, 1 - suffix_first]], axis=1) + MARK - starts[moved]
    return _strings(data[_places(starts.ravel(), distances.ravel(), int(text_begins[-1]))], text_begins)


def fill_in_middle(
    docs: DataFrame, seed: int = 1, plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT
) -> DataFrame:
    """One row per document: ``doc_id``, ``n`` (its tokens), ``form`` ('plain', 'psm' or 'spm'),
    ``prefix_chars, middle_chars`` (null if plain) and ``output``.

    Cuts and form follow from the id and the seed alone, so each run gives the same result
    and rows that repeat an id are cut by the same numbers. A null text counts as empty;
    empty texts, and those that hold a mark themselves, stay plain. An empty table gives no
    rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            ids = part.column("doc_id")
            made = _transform(ids.to_pylist(), part.column("text"), seed, plain_percent, suffix_first_percent)
            yield pa.record_batch([ids, *made], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kinds = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, kinds)


def with_restored(rows: DataFrame) -> DataFrame:
    """``rows`` with one more column, ``restored``: the text that ``output`` and ``form`` stand
    for. A null output is an empty text."""
    kinds = StructType([*rows.schema.fields]).add("restored", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "output"):
            yield pa.record_batch([*part.columns, _restore(part.column("output"), part.column("form"))], names=kinds.names)

    return rows.mapInArrow(run, kinds)


def fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's form and parts, with digests of the output and of the text rebuilt."""
    return with_restored(fill_in_middle(documents(spark, folder))).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )
