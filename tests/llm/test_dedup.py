"""Exact, near and passage de-duplication against plain Python."""

import random
import re
from hashlib import sha256

import pytest
from xxhash import xxh64_intdigest

from emberline.llm import substring_dedup
from emberline.llm.components import components
from emberline.llm.exact_dedup import EXACT_DEDUP_SQL, drop_exact_copies, exact_dedup_job, exact_groups
from emberline.llm.quality import drop_poor
from emberline.llm.simhash import close_pairs, drop_near_copies, near_groups
from emberline.llm.substring_dedup import drop_repeats, strip_repeats, substring_dedup_job
from tests.llm.samples import by_id, ids_and_texts, sentence, table, texts
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, texts()).cache()


@pytest.mark.parametrize("hash_bits", [128, 4])
def test_exact_groups(docs, hash_bits):
    """With 4 bits most hashes collide, and the bytes tell texts apart."""
    groups = {}
    for i, t in ids_and_texts(docs):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t), []).append(i)
    found = by_id(exact_groups(docs, hash_bits=hash_bits))
    for body, ids in groups.items():
        for i in ids:
            r = found[i]
            assert (r.keep_id, r.group_size, r.kept) == (ids[0], len(ids), i == ids[0])
            assert r.text_sha256 == sha256(body.encode()).hexdigest()
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_exact_groups_match_sql(spark, odd_dir):
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert_same(exact_dedup_job(spark, odd_dir).select(*columns), duck(odd_dir).execute(EXACT_DEDUP_SQL).fetchall())


def plain_fingerprint(text: str) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_groups(docs):
    rows = ids_and_texts(docs)
    prints = {i: plain_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:  # labels spread one link at a time
        spread = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if spread == group:
            break
        group = spread
    found = by_id(near_groups(docs))
    assert {i: (f"{prints[i]:016x}", group[i]) for i in prints} == {i: (r.fingerprint, r.component_id) for i, r in found.items()}
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group.values()))


@pytest.mark.parametrize("long_list", [2000, 3])
def test_close_pairs_lose_none(spark, long_list):
    """Also when lists are split because they count as long."""
    base = 0x0123456789ABCDEF
    values = [base ^ (1 << a) ^ (1 << b) for a in range(0, 63, 9) for b in range(5, 63, 11)] + [base, 0, 7, 15]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    want = {(x, y) for x in values for y in values if x < y and ((x ^ y) & (2**64 - 1)).bit_count() <= 3}
    found = close_pairs(spark.createDataFrame([(v,) for v in values], "bits long"), long_list=long_list)
    assert {(r.x, r.y) for r in found.collect()} == want


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 130)}


def test_passages(docs):
    seen, want = {}, {}
    for i, t in ids_and_texts(docs):
        words = t.encode().split()
        stays = [True] * len(words)
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k : k + 13]), i) < i:
                stays[k : k + 13] = [False] * 13
        want[i] = (len(words), stays.count(False), [w for w, s in zip(words, stays, strict=True) if s])
    found = by_id(strip_repeats(docs))
    assert want == {i: (r.n_words, r.n_removed, (r.text or "").encode().split()) for i, r in found.items()}
    assert any(n for _, n, _ in want.values())
    assert drop_repeats(docs).columns == docs.columns


@pytest.mark.parametrize("run", [exact_groups, near_groups, strip_repeats, drop_exact_copies, drop_near_copies])
def test_empty_table(docs, run):
    assert run(docs.limit(0)).collect() == []


def test_repeated_rows(docs):
    twice = docs.unionByName(docs)
    assert exact_groups(twice).count() == near_groups(twice).count() == strip_repeats(twice).count() == 2 * docs.count()


def test_rows_that_share_an_id(spark):
    """Equal rows leave one; a text stays although another one under its id is dropped."""
    one, two, three = (" ".join(f"{w}{i}" for i in range(30)) for w in ("stone", "river", "cloud"))
    rows = [(1, one), (1, one), (2, one), (2, two), (3, three), (3, "too short")]
    docs = spark.createDataFrame([(i, t, "en", "web") for i, t in rows], "doc_id long, text string, lang string, source string")
    left = [(1, one), (2, two), (3, three), (3, "too short")]
    for drop in (drop_exact_copies, drop_near_copies):
        assert sorted((r.doc_id, r.text) for r in drop(docs).collect()) == left
    assert sorted((r.doc_id, r.text) for r in drop_poor(docs).collect()) == sorted(rows[:5])


def test_passages_of_rows_that_share_an_id(spark):
    """Each row loses what its own text repeats, and nothing else."""
    rng = random.Random(4)
    passage, clean = sentence(rng, 30), " ".join(f"word{i}" for i in range(90))
    rows = [(1, f"x {passage}"), (2, f"a b {passage} c"), (2, "a b c"), (2, clean), (3, clean), (3, clean), (None, passage), (4, None)]
    docs = spark.createDataFrame([(i, t, 5, "own") for i, t in rows], "doc_id long, text string, n_words int, n_removed string")
    found = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in strip_repeats(docs).collect())
    assert found == [(0, 30, 0), (1, 31, 0), (2, 3, 0), (2, 33, 30), (2, 90, 0), (3, 90, 90), (3, 90, 90), (4, 0, 0)]
    left = drop_repeats(docs)
    assert left.columns == docs.columns and {(r.n_words, r.n_removed) for r in left.collect()} == {(5, "own")}


def test_common_passages_are_spread(spark, docs, monkeypatch):
    want = {i: r.n_removed for i, r in by_id(strip_repeats(docs)).items()}
    monkeypatch.setattr(substring_dedup, "COMMON", 2)
    assert {i: r.n_removed for i, r in by_id(strip_repeats(docs)).items()} == want


def test_passage_digests(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    left = by_id(strip_repeats(docs))
    for r in substring_dedup_job(spark, str(tmp_path)).collect():
        words = (left[r.doc_id].text or "").encode().split()
        assert r.kept_sha256 == sha256(b" ".join(words)).hexdigest()
