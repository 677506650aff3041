"""The whole way from documents to training sequences."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from emberline.llm.bpe import vocabulary
from tests.llm.samples import sentence, table, texts


def test_from_documents_to_sequences(spark, tmp_path):
    """With nulls, repeated rows, extra columns, copies, and passages that come again."""
    import random

    rng = random.Random(21)
    plain = [" ".join(f"{w}{rng.randrange(400)}" for w in sentence(rng, 60).split()) for _ in range(80)]
    late = f"{plain[-1]} {plain[2]}"
    rows = table(spark, [*plain, plain[3], plain[5] + " end", late, "too short", None, "", *texts(n=10)])
    docs = rows.unionByName(rows.limit(20))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"} <= set(found.columns)
    pieces = {}
    for r in found.collect():
        pieces.setdefault(r.doc_id, []).append((r.start, r.ids))
    decode = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")).decode
    left = {i: decode(np.frombuffer(b"".join(x for _, x in sorted(p)), dtype="<u4").tolist()[:-1]) for i, p in pieces.items()}
    ids = {i * 7 % 1000: t for i, t in enumerate(plain)}
    assert all(left[i].split() == t.split() for i, t in ids.items()), "clean documents stay as they are, once"
    gone = [i * 7 % 1000 for i in (80, 83, 84, 85)]  # a copy, a short text, a null and an empty one
    assert not set(gone) & left.keys()
    assert left.get(81 * 7 % 1000, "").split() in ([], ["end"]), "a near copy goes, or all that it repeats"
    assert left[82 * 7 % 1000].split() == [], "both of its passages are known"


def test_empty_table(spark, tmp_path):
    table(spark, texts(n=10)).limit(0).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
