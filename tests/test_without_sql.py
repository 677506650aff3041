"""Jobs whose result SQL cannot state: checked against exact answers within their
stated error, against brute force, or by held-out accuracy."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
from emberline.plans import  ratings, words
from emberline.sources.tables import load_table
from tests.oracle import duck


def test_approx_distinct_raters_within_error(spark, sf001):
    got = {r.movie_id: r.n_users_approx for r in ratings.approx_distinct_raters_per_movie_job(spark, sf001).collect()}
    exact = dict(duck(sf001).execute("SELECT movie_id, count(DISTINCT user_id) FROM ratings GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    close = 0
    for movie, n in exact.items():
        err = abs(got[movie] - n)
        assert err <= max(0.25 * n, 1 if n <= 10 else 0)
        if n <= 10:
            assert err <= 1
        close += err <= 0.1 * n
    assert close >= 0.95 * len(exact)


def test_approx_distinct_words_within_five_percent(spark, sf001):
    got = words.approx_distinct_words_job(spark, sf001).first()[0]
    exact = duck(sf001).execute(
        "SELECT count(DISTINCT lower(w)) FROM (SELECT unnest(regexp_split_to_array(value, '[^A-Za-z0-9_]+')) AS w FROM book_lines)"
    ).fetchone()[0]
    assert abs(got - exact) <= 0.05 * exact


def test_sampled_histogram_within_bound(spark, sf001):
    got = {r.rating: r.n_est for r in ratings.sampled_rating_histogram_job(spark, sf001).collect()}
    exact = dict(duck(sf001).execute("SELECT rating, count(*) FROM ratings GROUP BY 1").fetchall())
    for value, c in exact.items():
        if c > 200:
            assert value in got
        if value in got:
            assert abs(got[value] - c) <= 4 * math.sqrt(9 * c) + 10


def test_approx_top_words_are_near_the_exact_ones(spark, sf001):
    approx = dict(map(tuple, words.approx_top_words_job(spark, sf001).collect()))
    exact = dict(map(tuple, words.top_words_job(spark, sf001).collect()))
    assert len(approx) == 100 and len(approx.keys() & exact.keys()) >= 95
    assert all(abs(approx[w] - exact[w]) <= 0.02 * exact[w] for w in approx.keys() & exact.keys())


def test_late_report_matches_brute_force(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{folder}"
        got = sorted(
            (r.user_id, r.movie_id, r.lag_seconds)
            for r in ratings.late_ratings_report(load_table(spark, data_dir, "ratings"), block_rows=997).collect()
        )
        table = pq.read_table(f"{data_dir}/ratings.parquet").to_pandas()
        ts = table.rated_at.values.astype("datetime64[us]").astype("int64")
        prev = np.maximum.accumulate(np.concatenate([[ts[0]], ts[:-1]]))
        lag = prev - ts
        late = lag > 3600 * 10**6
        expected = sorted(zip(table.user_id[late].tolist(), table.movie_id[late].tolist(), (lag[late] // 10**6).tolist()))
        assert got == expected


def _full_cosines(rows):
    """Cosine of every two movies' rating vectors, from ``(user, movie, rating)``."""
    users = {u: i for i, u in enumerate({r[0] for r in rows})}
    movies = {m: i for i, m in enumerate(sorted({r[1] for r in rows}))}
    vectors = np.zeros((len(movies), len(users)))
    for u, m, x in rows:
        vectors[movies[m], users[u]] += x or 0
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ vectors.T / np.maximum(np.outer(norms, norms), 1e-9)
    ids = list(movies)
    return {(ids[i], ids[j]): cosines[i, j] for i, j in zip(*np.triu_indices(len(ids), 1), strict=True)}
