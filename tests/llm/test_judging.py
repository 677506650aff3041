"""Quality rules, scores, URL filters, shards and archives against plain Python."""

import gzip
import re
import zlib
from base64 import b32encode
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha1
from math import exp, inf, isclose, lgamma, log, log10, pi

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.llm import lm_scoring, quality
from emberline.llm.context_tree import CLASSES, Branches, fit_trunk
from emberline.llm.lm_scoring import score_texts
from emberline.llm.quality import FLOORS, judged
from emberline.llm.sharding import permuted, shard
from emberline.llm.url_filters import RULES, judged_urls, rule_table
from emberline.llm.warc import archive, read_archive, warc_round_trip_job
from emberline.session import fresh_dir
from tests.llm.samples import by_id, ids_and_texts, table, texts


def test_quality_counts_and_verdicts(spark):
    clean = texts(n=300)
    junk = [re.sub(r"(\w) ", r"\1### ", t) for t in clean[20:30] if len(t.split()) > 20]
    repeats = ["a line that comes again\n" * 9 + clean[40], " ".join(["one two three four five six seven eight nine"] * 4)]
    docs = table(spark, clean + junk + repeats)
    found = by_id(judged(docs))
    for i, t in ids_and_texts(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        covered = {j for k, w in enumerate(windows) if often[w] > 1 for j in range(k, k + 8)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered))
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        assert r.base_failed == failed and r.kept == (not failed and "###" not in t and len(words) > 1), t[:80]
    assert judged(docs.limit(0)).collect() == []


def test_scores(spark):
    docs = table(spark, texts(n=300))
    rows = ids_and_texts(docs)
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows}
    split = {i: [*t.encode().lower().split(), None] for i, t in rows}
    counts = Counter(w for i, ws in split.items() if not held[i] for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    found = by_id(score_texts(docs))
    for i, ws in split.items():
        base = sum(log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in ws)
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(ws), sum(w in counts for w in ws), total)
        assert isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    plain = [r for r in found.values() if r.held_out and 20 < r.n_tokens < 200]
    even = sum(len(b" ".join(split[r.doc_id][:-1])) + 2 for r in plain) * log10(1 / 256)
    assert sum(r.score for r in plain) > 0.3 * even  # far better than not having learned
    assert score_texts(docs.limit(0)).collect() == []


def test_rare_contexts_are_learned_from_large_texts(spark, monkeypatch):
    """A passage met three times among a million bytes is as well known as among few. Scores
    are the same if no gram is known to every task."""
    rng = np.random.default_rng(5)
    passage = "".join(rng.choice(list("bcdfghjklmnpqrstvwxz"), 400))  # made up
    ids = {held: [i for i in range(400) if (zlib.crc32(str(i).encode()) % 5 == 1) == held] for held in (True, False)}
    filler = [" ".join(rng.choice(["stone", "river", "light", "cloud"], 900)) for _ in range(200)]
    rows = [*zip(ids[False], [passage] * 3 + filler), (ids[True][0], passage), (ids[True][0], passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id, r.score) for r in score_texts(docs).collect())
    scores = [s for i, s in found if i == ids[True][0]]
    assert len(scores) == 2 and min(scores) > 400 * log10(0.5)
    monkeypatch.setattr(lm_scoring, "GRAM_SHARE", 1)
    monkeypatch.setattr(lm_scoring, "PART_GRAMS", 1000)
    monkeypatch.setattr(lm_scoring, "CELL_GRAMS", 20_000)
    again = sorted((r.doc_id, r.score) for r in score_texts(docs).collect())
    assert all(i == j and isclose(x, y, rel_tol=1e-9) for (i, x), (j, y) in zip(found, again, strict=True))


def test_estimates_and_distances(spark):
    """Against numpy, with junk in a group, a small group, and one whose features are all equal."""
    rng = np.random.default_rng(12)
    kinds = {"a": rng.normal(1, 0.3, (400, 4)) @ rng.normal(0.5, 0.5, (4, 4)), "b": rng.normal(2, 1, (12, 4)), "c": np.full((30, 4), 0.5)}
    kinds["a"][:60] += 9
    rows = [(k, *map(float, x)) for k, xs in kinds.items() for x in xs]
    found = quality.central_estimates(spark.createDataFrame(rows, ["kind", *FLOORS]))
    factors = {r.kind: r for r in quality._factored(found).collect()}
    floors = np.array(list(FLOORS.values()))

    def ranked(values: np.ndarray, share: float) -> float:
        return np.sort(values)[int(np.ceil(share * len(values))) - 1]

    for r in found.collect():
        x = kinds[r.kind]
        centre = np.array([ranked(c, 0.5) for c in x.T])
        spread = np.diag(np.maximum([(ranked(c, 0.75) - ranked(c, 0.25)) / 1.349 for c in x.T], floors) ** 2)
        for _ in range(quality.STEPS):
            away = x - centre
            distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(spread), away)
            near = x[distance <= ranked(distance, quality.CENTRAL_SHARE) * (1 + 1e-12)]
            centre, spread = near.mean(axis=0), np.cov(near.T, bias=True) + np.diag(floors**2)
        assert r.n == len(near) and np.allclose([r[f"m{i}"] for i in range(4)], centre)
        assert np.allclose([r[f"c{i}{j}"] for i in range(4) for j in range(i + 1)], spread[np.tril_indices(4)])
        assert np.allclose([factors[r.kind][f"l{i}{j}"] for i in range(4) for j in range(i + 1)], np.linalg.cholesky(spread)[np.tril_indices(4)])


def test_small_groups_lean_on_all_documents(spark):
    """Verdicts change little by little as a group grows, not at once."""
    columns = ["kind", "n", "m0", "c00"]
    rows = [("", 1000, 1.0, 2.0), ("few", 1, 3.0, 6.0), ("half", quality.COMMON_DOCUMENTS, 3.0, 6.0), ("many", 10**9, 3.0, 6.0)]
    found = {r.kind: (r.m0, r.c00) for r in quality._blended(spark.createDataFrame(rows, columns)).collect()}
    assert found["half"] == (2.0, 4.0) and np.allclose(found["many"], (3, 6)) and np.allclose(found["few"], (1, 2), atol=0.1)


def plain_score(text: str, training: list[str]) -> float:
    """log10 of a text's probability by context-tree weighting, straight from its definition:
    at each node, the mean of its own estimate's probability of all that it has met and the
    product of its longer contexts' probabilities."""

    def steps(t: str) -> list[tuple[tuple, int]]:
        """Each binary decision: the classes before its byte, nearest first, with its earlier bits."""
        data = b" ".join(t.lower().encode().split()) + (b" " if t.split() else b"") + b"\0 "
        classes = [0] * 6 + [int(CLASSES[b]) for b in data]
        return [((tuple(classes[k : k + 6][::-1]), 1 << i | b >> (8 - i)), b >> (7 - i) & 1) for k, b in enumerate(data) for i in range(8)]

    met = defaultdict(lambda: [0, 0])
    longer = defaultdict(set)
    for t in training:
        for (context, earlier), bit in steps(t):
            for depth in range(7):
                met[context[:depth], earlier][bit] += 1
                if depth:
                    longer[context[: depth - 1], earlier].add(context[:depth])

    def own(n: list[int]) -> float:
        return lgamma(n[0] + 0.5) + lgamma(n[1] + 0.5) - lgamma(sum(n) + 1) - log(pi)

    @cache
    def mixed(context: tuple, earlier: int) -> float:
        alone = own(met[context, earlier])
        if len(context) == 6:
            return alone
        return float(np.logaddexp(alone, sum(mixed(c, earlier) for c in longer[context, earlier]))) - log(2)

    total = 0.0
    for (context, earlier), bit in steps(text):
        known, left, last = 0.0, 1.0, 0.5
        for depth in range(7):
            n = met.get((context[:depth], earlier))
            if n is None:
                break
            last = (n[1] + 0.5) / (sum(n) + 1)
            split = sum(mixed(c, earlier) for c in longer[context[:depth], earlier]) if depth < 6 else -inf
            weight = 1 / (1 + exp(split - own(n))) if depth < 6 else 1.0
            known, left = known + left * weight * last, left * (1 - weight)
        one = known + left * last
        total += log10(one if bit else 1 - one)
    return total


def test_scores_match_a_direct_calculation(spark):
    rows = list(enumerate(["the river runs", "the riven stone", "a river, a stone", "Über the river", "", "rivers run\nto the sea 42", None, "the the the"]))
    held = [zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows]
    assert any(held)
    training = [t or "" for (_, t), h in zip(rows, held, strict=True) if not h]
    found = by_id(score_texts(spark.createDataFrame(rows, "doc_id long, text string")))
    for i, t in rows:
        assert isclose(found[i].score, plain_score(t or "", training), rel_tol=1e-6), t


def test_each_context_has_a_distribution():
    """After contexts that training has met, and after one that it has not."""
    contexts = np.array([1, 2, 1 << 35])
    keys = ((contexts[:, None] << 8) | np.arange(256)).ravel()
    counts = np.zeros((3, 256), dtype=np.int64)
    counts[0, [97, 98]], counts[1, 98] = (900, 100), 100
    branches = Branches(keys, counts.ravel())
    scores = branches.scores(fit_trunk(*branches.trunk())).reshape(3, 256)
    assert np.allclose((10.0**scores).sum(axis=1), 1, atol=1e-5)


def test_urls(spark):
    urls = ["http://a.Example.org/es/x?q", "https://example.org/en/12", "http://org", "http://org/", "x://b.com/fr/#t", "x://com/de/", "http://notorg/x", "http://com.net/de/", "mailto:x", "", None, "http://example.org/es/x://y/", "http://example.org/es/x"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(0, urls[0])], "page_id long, url string")
    want = []
    for i, url in [*enumerate(urls), (0, urls[0])]:
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
        fits = [(len(h + p), h + p, v) for v, h, p in RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        want.append((i, host, path, *(max(fits)[1:] if fits else (None, "allow"))))
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, judged_urls(pages, rule_table(spark, RULES)).collect()), key=key) == sorted(want, key=key)
    assert judged_urls(pages.limit(0), rule_table(spark, RULES)).collect() == []


def test_shards(spark):
    docs = table(spark, texts())
    rows = shard(docs.unionByName(docs.limit(3)), shards=8).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert shard(docs.limit(0)).collect() == []


def test_permutation(spark):
    for n in (1, 2, 3, 7, 100, 4097):
        places = [r[0] for r in spark.range(n).select(permuted(F.col("id"), n)).collect()]
        assert sorted(places) == list(range(n))


def test_archive(spark):
    html = ["<p>é</p>", "same", "same", None, "", "long " * 9000, "same"]
    pages = spark.createDataFrame([(i, f"http://x/{i}\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = fresh_dir(spark, "archive-test")
    archive(pages, path, min_bytes=1)
    found = {int(r.record_id.rpartition(":")[2]): r for r in read_archive(spark, path).collect()}
    for i, h in enumerate(html):
        body, r = (h or "").encode(), found[i]
        assert r.payload_digest == "sha1:" + b32encode(sha1(body).digest()).decode() and r.payload_bytes == len(body)
        again = h == "same" and i < 6
        assert (r.record_type, r.refers_to) == (("revisit", "urn:page:6") if again else ("response", None))
        assert r.payload == (None if again else body)
    only = read_archive(spark, path).where("record_type = 'revisit'")
    assert only.count() == 2
    empty = fresh_dir(spark, "archive-test")
    archive(pages.limit(0), empty)
    assert read_archive(spark, empty).collect() == []


def _plain_record(kind: str, uri: str, block: bytes, http: bool = True, name: str = "Content-Length") -> bytes:
    """As another writer may put it: other order and case of headers, some more of them."""
    content = "application/http;msgtype=response" if http else "text/plain"
    head = f"WARC/1.0\r\n{name}: {len(block)}\r\nWARC-Type: {kind}\r\nwarc-target-uri: {uri}\r\nContent-Type: {content}\r\nX-Note: two\r\n  lines\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def test_archives_of_other_writers(spark, tmp_path):
    body = "<p>é</p>\r\n\r\nmore".encode() * 50_000
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\ncontent-length: 7\r\n\r\n"
    records = [
        _plain_record("warcinfo", "", b"software: made up", http=False),
        _plain_record("response", "http://x/1", http + body),
        _plain_record("response", "http://x/2", http, name="content-length"),
        _plain_record("revisit", "http://x/3", http),
        _plain_record("resource", "http://x/4", body, http=False),
    ]
    want = [("warcinfo", 17), ("response", len(body)), ("response", 0), ("revisit", 7), ("resource", len(body))]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "notes.txt").write_text("not an archive")
    rows = read_archive(spark, str(tmp_path)).collect()
    assert sorted((r.record_type, r.payload_bytes) for r in rows) == sorted(want * 3)
    assert {r.payload for r in rows if r.target_uri in ("http://x/1", "http://x/4")} == {body}
    for name in ("a.warc", "b.warc.gz"):
        only = read_archive(spark, str(tmp_path / name)).where("target_uri = 'http://x/2'").collect()
        assert [(r.record_type, r.payload) for r in only] == [("response", b"")]


@pytest.mark.parametrize("data", [b"", b"no archive\r\n\r\n", _plain_record("response", "x", b"text")[:-9], _plain_record("response", "x", b"text") + b"junk"])
def test_unreadable_archives_fail(spark, tmp_path, data):
    (tmp_path / "a.warc").write_bytes(data)
    for found in (read_archive(spark, str(tmp_path)), read_archive(spark, str(tmp_path)).where("record_type = 'none'")):
        with pytest.raises(Exception, match="WARC record|broken off"):
            found.collect()


def test_a_folder_without_archives_fails(spark, tmp_path):
    with pytest.raises(Exception, match="no finished web archive"):
        read_archive(spark, str(tmp_path)).collect()


def test_archived_pages_keep_their_digests(spark, odd_dir):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    for r in warc_round_trip_job(spark, odd_dir).collect():
        assert (r.payload_bytes, r.payload_digest) == (len(pages[r.page_id]), b32encode(sha1(pages[r.page_id]).digest()).decode())
