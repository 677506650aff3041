"""Encoding against the tokenizers library; packing by its laws."""

import os
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import packing_stage
from emberline.llm.bpe import bpe_round_trip_job, decode_ids, encode_texts, encode_unsplit, vocabulary
from emberline.llm.packing import pack, packing_job
from tests.llm.samples import by_id, ids_and_texts, table, texts

ODD = ["x\xa0 y", "x \xa0y", "　 a", "foo <|endoftext|> bar", "a<|endoftext|>b  c", "é ́e É", "ΑΣ Σ. ΟΔΟΣ", "\x1c a\x1cb", "a\x85b \x85 c", "日本語 テスト 한국어", "İstanbul", "a×b÷c ß", "\n x", " x "]


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, texts() + ODD).cache()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_decoded_texts(docs, name):
    plain = Tokenizer.from_file(vocabulary(name))
    encoded = encode_texts(docs, vocabulary(name))
    found = by_id(decode_ids(encoded, vocabulary(name)))
    for i, t in ids_and_texts(docs):
        ids = plain.encode(t, add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, dtype="<u4").tolist() == ids, t[:50]
        assert found[i].text == plain.decode(ids, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), vocabulary(name)).collect() == decode_ids(encoded.limit(0), vocabulary(name)).collect() == []
    assert encode_texts(docs.unionByName(docs), vocabulary(name)).count() == 2 * docs.count()


def test_digests(spark, odd_dir):
    """Of ids and decoded texts, and of packed pieces."""
    docs = dict(ids_and_texts(spark.read.parquet(f"{odd_dir}/documents.parquet")))
    plain = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    for r in bpe_round_trip_job(spark, odd_dir).collect():
        ids = plain.encode(docs[r.doc_id], add_special_tokens=False).ids
        packed, text = np.array(ids, dtype="<u4").tobytes(), plain.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha256(packed).hexdigest(), sha256(text.encode()).hexdigest())
    plain = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    ids_of = {i: np.array([*plain.encode(t, add_special_tokens=False).ids, 0], dtype="<u4") for i, t in docs.items()}
    for r in packing_job(spark, odd_dir).collect():
        assert r.ids_crc32 == zlib.crc32(ids_of[r.doc_id][r.start : r.start + r.length].tobytes()) and r.doc_tokens == len(ids_of[r.doc_id])


@pytest.mark.parametrize("piece", [40, 333])
def test_unsplit_text_joins_to_the_same_ids(piece):
    rng = np.random.default_rng(3)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text in ["".join(rng.choice(list("abcdeést'1!日"), 2000)), "a" * 1500, "the" * 500]:
        assert encode_unsplit(plain, text, piece) == plain.encode(text, add_special_tokens=False).ids


def test_packing(docs):
    vocab = vocabulary("byte_bpe_50k.json")
    plain = Tokenizer.from_file(vocab)
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in pack(docs, vocab, size=64, group_tokens=4096).collect():
        ids = np.frombuffer(r.ids, dtype="<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id][r.start] = ids
        sequences[r.sequence_id][r.offset] = r.length
    for i, t in ids_and_texts(docs):
        joined = []
        for start in sorted(pieces[i]):
            assert start == len(joined)
            joined += pieces[i][start]
        assert joined == plain.encode(t, add_special_tokens=False).ids + [0]
    for parts in sequences.values():
        at = 0
        for offset in sorted(parts):
            assert offset == at
            at += parts[offset]
        assert at <= 64
    tokens = sum(sum(p.values()) for p in sequences.values())
    assert tokens > 0.97 * 64 * len(sequences)
    assert pack(docs.limit(0), vocab).collect() == []


def test_training_sequences_carry_their_ids(spark, docs):
    plain = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    found = packing_stage(spark, docs.where("length(text) between 1 and 500"), "").collect()
    whole = {r.doc_id: np.frombuffer(r.ids, dtype="<u4").tolist() for r in found if r.length == r.doc_tokens}
    texts_of = dict(ids_and_texts(docs))
    assert whole and all(ids == plain.encode(texts_of[i], add_special_tokens=False).ids + [0] for i, ids in whole.items())
