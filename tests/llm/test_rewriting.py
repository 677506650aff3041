"""Fill-in-the-middle texts, spelling variants and decontamination against plain Python."""

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from emberline.llm import decontamination
from emberline.llm.decontamination import contamination, drop_contaminated
from emberline.llm.fill_in_middle import fill_in_middle, fill_in_middle_job, with_restored
from emberline.llm.phrase_automaton import PIECE_WORDS, build, occurrences
from emberline.llm.spelling import letter_runs, spelling_variants
from tests.llm.samples import by_id, ids_and_texts, sentence, table, texts


def plain_transform(doc_id: int, text: str) -> tuple:
    """By plain slices: n, form, prefix and middle characters, output."""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def marked(spark):
    """Also texts with marks, whole and in pieces."""
    odd = ["<P>", "a<S>b", "<", "<P", "P>", "M>x<", "<S", ">", "é", "\U0001f600<M", "ab" * 3000]
    return table(spark, texts(n=200) + odd * 4)


def test_fill_in_middle(marked):
    rows = ids_and_texts(marked)
    found = by_id(with_restored(fill_in_middle(marked)))
    assert {i: plain_transform(i, t) for i, t in rows} == {
        i: (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for i, r in found.items()
    }
    assert {i: t for i, t in rows} == {i: r.restored for i, r in found.items()}
    assert {r.form for r in found.values()} == {"plain", "psm", "spm"}


def test_fill_in_middle_shares_and_odd_tables(marked):
    assert {r.form for r in fill_in_middle(marked, plain_percent=100).collect()} == {"plain"}
    assert "psm" not in {r.form for r in fill_in_middle(marked, plain_percent=0, suffix_first_percent=100).collect()}
    assert with_restored(fill_in_middle(marked.limit(0))).collect() == []
    assert fill_in_middle(marked.unionByName(marked)).count() == 2 * marked.count()


def test_fill_in_middle_digests(spark, odd_dir):
    docs = dict(ids_and_texts(spark.read.parquet(f"{odd_dir}/documents.parquet")))
    for r in fill_in_middle_job(spark, odd_dir).collect():
        want = plain_transform(r.doc_id, docs[r.doc_id])
        assert (r.output_sha256, r.restored_sha256) == tuple(sha256(t.encode()).hexdigest() for t in (want[4], docs[r.doc_id]))


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character leads from a to b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants(spark):
    """Words over a small alphabet have many neighbours, runs of equal letters and ties."""
    rng = np.random.default_rng(3)
    counts = {"".join(rng.choice(list("aabé"), rng.integers(3, 8))): int(rng.integers(1, 40)) for _ in range(500)}
    counts |= {"aaaaa": 40, "aaaaaa": 90, "aaaaaaa": 300, "river": 5, "stone": 3}
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, want = {}, {}
    for w, n in words.items():
        others = sorted((-m, v) for v, m in words.items() if near(v, w))
        forms[w] = others[0] if others and -others[0][0] >= 2 * n else None
        want[w] = [forms[w] and forms[w][1], n, len(others), forms[w] and -forms[w][0]]
    for w in words:
        root = w
        while forms[root]:
            root = forms[root][1]
        want[w].insert(1, root)
    rows = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)], "word string")
    assert {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in spelling_variants(rows).collect()} == want
    assert any(want[w][1] != want[w][0] is not None for w in want), "some chain has two steps"
    assert spelling_variants(rows.limit(0)).collect() == []


def test_letter_runs(spark):
    rows = table(spark, ["Ab-cÀÉ x1y\U0001f600Zß", None, "", "Don't", "don't"])
    got = Counter(r.word for r in letter_runs(rows).collect())
    assert got == Counter(["ab", "cÀÉ", "x", "y", "zß", "don", "t", "don", "t"])


def plain_hits(text: str, items: dict, window: int) -> tuple[int, int, list[str]]:
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))

    words, hit, found = split(text), set(), set()
    for item_id, item in items.items():
        own = split(item)
        size = min(window, len(own))
        windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
        for k in range(len(words) - size + 1):
            if tuple(words[k : k + size]) in windows:
                hit.update(range(k, k + size))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def leaks(spark):
    """Documents with whole items, parts of them just at and below the window, and short items."""
    import random

    rng = random.Random(8)
    items = {i: sentence(rng, n) for i, n in enumerate([30, 12, 10, 400, 3, 1, 9, 10])}
    items |= {20: None, 21: "", 22: "...", 23: items[0], 24: "tail " + items[1], 25: "zebra"}
    words = {i: (t or "").split() for i, t in items.items()}
    docs = texts(n=40) + [
        f"{sentence(rng, 6)} {' '.join(words[i][a:b])}\n{sentence(rng, 5)}"
        for i, a, b in [(0, 0, 30), (0, 3, 13), (0, 3, 12), (1, 0, 12), (3, 0, 400), (3, 7, 300), (6, 0, 9), (6, 1, 9), (24, 0, 13)]
    ]
    docs += [items[0].upper().replace(" ", ", "), items[2], f"{items[2]} {items[2]}", "Zebra!", "zebras", f"({items[3]})" * 3]
    return table(spark, docs), items


@pytest.mark.parametrize(("window", "automaton_bytes", "automata"), [(10, 1 << 20, 8), (4, 600, 2)])
def test_contamination(spark, leaks, monkeypatch, window, automaton_bytes, automata):
    """Also with items dealt to several automata and passes."""
    monkeypatch.setattr(decontamination, "AUTOMATA", automata)
    docs, items = leaks
    rows = spark.createDataFrame([*items.items(), (0, items[0])], "item_id long, text string")
    found = by_id(contamination(docs, rows, window, automaton_bytes))
    want = {i: plain_hits(t, items, window) for i, t in ids_and_texts(docs)}
    assert want == {i: (r.n_words, r.n_hit, r["items"]) for i, r in found.items()}
    assert all(r.contaminated == (r.n_hit > 0) for r in found.values())


def test_passages_of_items_are_cut_out(spark, leaks):
    docs, _ = leaks
    item = "the quick panda writes seven long letters to nobody every week"
    rows = spark.createDataFrame([(1, item)], "item_id long, text string")
    made = table(spark, [f"Before it. {item.title()}! After it, {'and so on ' * 9}", item, f"x {item}", None, "clean text"])
    kept = drop_contaminated(made.withColumnRenamed("count", "spans"), rows)
    assert kept.columns == [c if c != "count" else "spans" for c in made.columns]
    assert sorted(r.text or "" for r in kept.collect()) == ["", f"Before it. ! After it, {'and so on ' * 9}", "clean text"]
    assert drop_contaminated(docs, rows.limit(0)).count() == docs.count()
    assert contamination(docs.limit(0), rows).collect() == []


def test_long_shared_stretches():
    """Read in overlapping pieces, they lose no window."""
    rng = np.random.default_rng(1)
    text = rng.integers(1, 1 << 60, 5 * PIECE_WORDS).astype(np.uint64)
    last, size, item = occurrences(build([text, text[:3]], 10), text, np.array([0]))
    assert sorted(zip(last.tolist(), size.tolist(), item.tolist(), strict=True)) == sorted([(2, 3, 1), *((k, 10, 0) for k in range(9, len(text)))])
