"""Byte-pair encoding of whole texts, and decoding of the ids.

The ids equal those of the tokenizers library for the same vocabulary file. Words repeat,
so a task keeps the ids of words that it has met and calls the library for new ones
only. A stretch of text without a place to split it could keep one core busy for long:
it is encoded in halves side by side, and around each join a window is encoded again,
wider each time, until it agrees with both sides.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emberline.llm.common import documents, text_slices
from emberline.llm.tokens import IS_SPACE, Words, find_words, text_bytes

#: Characters without white space that are encoded in one piece.
LONG_RUN = 8192
#: Words whose ids a task keeps; beyond that it starts anew.
KEPT_WORDS = 1_000_000
#: Equal ids in a row, at equal places, that make two encodings agree.
AGREED = 6


def _with_places(tokenizer: Tokenizer, text: str, begin: int) -> tuple[list[int], list[tuple[int, int]]]:
    found = tokenizer.encode(text, add_special_tokens=False)
    return found.ids, [(a + begin, b + begin) for a, b in found.offsets]


def _agreement(left: tuple, right: tuple, after: int = 0) -> tuple[int, int] | None:
    """The first place where two encodings of overlapping text run alike: an index into each."""
    place = {span: i for i, span in enumerate(right[1])}
    for i in range(after, len(left[0]) - AGREED + 1):
        j = place.get(left[1][i])
        if j is None or (j and right[1][j - 1][1] != right[1][j][0]) or (i and left[1][i - 1][1] != left[1][i][0]):
            continue
        if left[0][i : i + AGREED] == right[0][j : j + AGREED] and left[1][i : i + AGREED] == right[1][j : j + AGREED]:
            return i, j
    return None


def _joined(tokenizer: Tokenizer, text: str, left: tuple, right: tuple, cut: int) -> tuple:
    """The encoding of ``text[begin:end]`` from those of its parts before and after ``cut``."""
    begin, end = left[2], right[2] + right[3]
    reach = 64
    while cut - reach > begin or cut + reach < end:
        a, b = max(begin, cut - reach), min(end, cut + reach)
        i = next((k for k, (x, _) in enumerate(left[1]) if x >= a), 0)
        window = _with_places(tokenizer, text[left[1][i][0] if left[1] else a : b], left[1][i][0] if left[1] else a)
        head = _agreement((left[0][i:], left[1][i:]), window)
        if head is not None:
            tail = _agreement(window, right[:2], head[1])
            if tail is not None:
                k = i + head[0]
                ids = left[0][:k] + window[0][head[1] : tail[0]] + right[0][tail[1] :]
                places = left[1][:k] + window[1][head[1] : tail[0]] + right[1][tail[1] :]
                return ids, places, begin, end - begin
        reach *= 2
    return (*_with_places(tokenizer, text[begin:end], begin), begin, end - begin)


def encode_unsplit(tokenizer: Tokenizer, text: str, piece: int = LONG_RUN) -> list[int]:
    """Ids of a long text by joining the encodings of its pieces as a tree."""
    if len(text) <= piece:
        return tokenizer.encode(text, add_special_tokens=False).ids
    cuts = range(0, len(text), piece)
    parts = [
        (x.ids, [(a + c, b + c) for a, b in x.offsets], c, min(piece, len(text) - c))
        for c, x in zip(cuts, tokenizer.encode_batch([text[c : c + piece] for c in cuts], add_special_tokens=False), strict=True)
    ]
    while len(parts) > 1:
        pairs = [_joined(tokenizer, text, a, b, b[2]) for a, b in zip(parts[::2], parts[1::2], strict=False)]
        parts = pairs + parts[2 * len(pairs) :]
    return parts[0][0]


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the tokens of a vocabulary file: printable
    Latin-1 characters stand for themselves, and the others for those from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class WordCoder:
    """Encodes many words of plain Latin text in one call.

    It merges by rank alone, which needs a vocabulary whose ids follow the order of its
    merges, as those of the byte-level kind do. Where words of the vocabulary end in a
    mark of their own, a zero byte takes its place.
    """

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, tokenizer: Tokenizer):
        spec = json.loads(tokenizer.to_str())
        model, added = spec["model"], {t["content"] for t in spec["added_tokens"]}
        letters, end = byte_letters(), model.get("end_of_word_suffix") or ""
        ranks = {}
        for token, rank in model["vocab"].items():
            if token not in added:
                body = token.removesuffix(end) if end and token != end else token
                ranks[bytes(letters[c] for c in body) + b"\0" * (body != token)] = rank
        self.added = [t.encode() for t in added]
        self.spaces_count = not end
        pattern = self.PATTERN if self.spaces_count else "[^\\x00\\x01]+\\x00|\\x01"
        self.coding = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        if self.spaces_count:
            self.begins = np.zeros(max(ranks.values()) + 1, dtype=bool)
            self.begins[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True
        else:
            split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
            self.pieces, self.gap = regex.compile(f"({split})|\\s"), ranks[b"\x01"]

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each word has. Words hold no white space, except
        that each begins with one space if the vocabulary encodes spaces."""
        if self.spaces_count:
            ids = np.array(self.coding.encode_ordinary(b"".join(words).decode()), dtype=np.uint32)
            return ids, np.diff(np.flatnonzero(self.begins[ids]), append=len(ids))
        found = self.pieces.findall(b" ".join([*words, b""]).decode().lower())
        ids = np.array(self.coding.encode_ordinary("".join([x + "\0" if x else "\1" for x in found])), dtype=np.uint32)
        gaps = np.flatnonzero(ids == self.gap)
        return np.delete(ids, gaps), np.diff(gaps, prepend=-1) - 1


#: Bytes of plain words: printable ASCII, and Latin-1 letters, which begin with 0xC3 in UTF-8.
#: Line breaks stand inside pieces only where spaces are encoded.
_PLAIN = np.zeros(256, dtype=bool)
_PLAIN[0x0A] = True
_PLAIN[0x21:0x7F] = True
_PLAIN[0xC3] = True


class Encoder:
    """Encodes texts to ids. The words met so far are kept as arrays, sorted by hash, so that
    a text costs a few vector operations and the vocabulary file is asked for new words only.
    Two words are taken for one only if their 64-bit hashes are equal.
    """

    #: White space beyond ASCII, and control characters that some rules count as such.
    OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = WordCoder(self.tokenizer)
        self.forget()

    def forget(self) -> None:
        self.hashes = np.empty(0, dtype=np.uint64)
        self.begins = np.empty(0, dtype=np.int64)
        self.sizes = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype=np.uint32)

    def split(self, texts: list[str]) -> Words:
        """Pieces that are encoded independently. Where spaces are encoded, each piece but a
        text's first begins with the space before a word; else pieces are words."""
        found = find_words(pa.array(texts, pa.large_string()))
        if not self.words.spaces_count:
            return found
        data, begins = text_bytes(pa.array(texts, pa.large_string()))
        before_word = np.zeros(len(data), dtype=bool)
        before_word[:-1] = (data[:-1] == 0x20) & ~IS_SPACE[data[1:]]
        before_word[begins[1:] - 1] = False
        before_word[begins[:-1]] = True
        starts = np.flatnonzero(before_word)
        first = np.searchsorted(starts, begins)
        ends = np.append(starts[1:], len(data))
        ends[first[1:] - 1] -= 1  # without the space that ends each text here
        return Words(data, starts, ends, first)

    def learn(self, words: Words, new: np.ndarray, at: np.ndarray) -> None:
        """Keeps the ids of words that are new; ``at``: where the words of these hashes stand."""
        if len(self.hashes):
            place = np.minimum(np.searchsorted(self.hashes, new), len(self.hashes) - 1)
            fresh = self.hashes[place] != new
            new, at = new[fresh], at[fresh]
        if not len(new):
            return
        data, starts, ends = words.data, words.starts[at], words.ends[at]
        plain = _PLAIN[data]
        plain[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        odd = np.concatenate([[0], np.cumsum(~plain)])
        led = starts + self.words.spaces_count  # the space at the front is no oddity
        simple = (ends > led) & (odd[ends] == odd[np.minimum(led, ends)]) & (ends - starts <= LONG_RUN)
        if self.words.spaces_count:
            simple &= data[np.minimum(starts, len(data) - 1)] == 0x20
        raw = data.tobytes()
        bodies = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        if any(t in raw for t in self.words.added):
            simple &= [not any(t in w for t in self.words.added) for w in bodies]
        easy, hard = np.flatnonzero(simple), np.flatnonzero(~simple)
        ids, sizes = self.words.encode([bodies[i] for i in easy]) if len(easy) else (self.ids[:0], self.sizes[:0])
        others = [encode_unsplit(self.tokenizer, bodies[i].decode()) for i in hard]
        all_sizes = np.concatenate([sizes, np.array([len(x) for x in others], dtype=np.int64)])
        all_ids = np.concatenate([self.ids, ids, *[np.array(x, dtype=np.uint32) for x in others]])
        all_begins = len(self.ids) + np.cumsum(all_sizes) - all_sizes
        merged = np.concatenate([self.hashes, new[easy], new[hard]])
        order = np.argsort(merged, kind="stable")
        self.hashes, self.ids = merged[order], all_ids
        self.begins = np.concatenate([self.begins, all_begins])[order]
        self.sizes = np.concatenate([self.sizes, all_sizes])[order]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; a null text is empty."""
        texts = [t or "" for t in texts]
        whole = {i: encode_unsplit(self.tokenizer, t) for i, t in enumerate(texts) if self.OTHER_SPACE.search(t)}
        words = self.split(["" if i in whole else t for i, t in enumerate(texts)])
        if not len(words.starts):
            return [np.array(whole.get(i, ()), dtype=np.uint32) for i in range(len(texts))]
        if len(self.hashes) > KEPT_WORDS:
            self.forget()
        distinct, at, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        self.learn(words, distinct, at)
        place = np.searchsorted(self.hashes, distinct)[which]
        sizes, ends = self.sizes[place], np.cumsum(self.sizes[place])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.begins[place] - (ends - sizes), sizes)]
        cuts = np.concatenate([[0], ends])[words.first]
        return [np.array(whole[i], dtype=np.uint32) if i in whole else ids[a:b] for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]


class Decoder:
    """Decodes ids as the vocabulary's own rule says, such as bytes that make up characters. A
    vocabulary without one gives its tokens, joined by spaces."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.own_rule = tokenizer if tokenizer.decoder is not None else None
        self.tokens = np.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], dtype=object)

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, dtype="<u4")
        if self.own_rule is not None:
            return self.own_rule.decode(numbers.tolist(), skip_special_tokens=False)
        return " ".join(self.tokens[numbers])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each vocabulary and Python worker, which keeps its words across tasks."""
    return Encoder(path)


@lru_cache(maxsize=2)
def decoder(path: str) -> Decoder:
    return Decoder(path)


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids`` (binary: little-endian unsigned 32-bit ids) for every document.

    A null or empty text has no ids. Rows that repeat an id are encoded by their own texts, and
    an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            encoded = encoder(path).encode(part.column("text").to_pylist())
            ids = pa.array([x.astype("<u4").tobytes() for x in encoded], pa.binary())
            yield pa.record_batch([part.column("doc_id"), ids], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids, text`` from ``doc_id, ids``, row by row; null ids are an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "ids"):
            texts = [decoder(path).decode(x or b"") for x in part.column("ids").to_pylist()]
            yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def digests(encoded: DataFrame, path: str) -> DataFrame:
    """What identifies each document's encoding and its decoded text, without either."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "ids"):
            ids = [x or b"" for x in part.column("ids").to_pylist()]
            texts = [sha256(decoder(path).decode(x).encode()).hexdigest() for x in ids]
            columns = [part.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([sha256(x).hexdigest() for x in ids]), pa.array(texts)]
            yield pa.record_batch(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return encoded.select("doc_id", "ids").mapInArrow(run, schema)


def bpe_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text they decode to."""
    path = vocabulary("word_bpe_49k.json")
    return digests(encode_texts(documents(spark, folder), path), path)
