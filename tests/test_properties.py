"""Laws that hold between jobs: counts add up, the anchored and full similarity
agree, a lookup equals a join when names are unique, and partitioning never
changes a result."""

from __future__ import annotations

import datetime
from hypothesis import strategies as st
from pyspark.sql import functions as F
from emberline.plans import heroes, ratings, words
from emberline.sources.tables import load_table
from tests.oracle import assert_same

T0 = datetime.datetime(2022, 3, 4, tzinfo=datetime.timezone.utc)


def test_histogram_counts_sum_to_rows(spark, sf001):
    r = load_table(spark, sf001, "ratings")
    assert ratings.rating_histogram(r).agg(F.sum("n")).first()[0] == r.count()


def test_lookup_equals_join_when_titles_are_unique(spark, sf001):
    r = load_table(spark, sf001, "ratings")
    known = load_table(spark, sf001, "movies").groupBy("movie_id").agg(F.max("title").alias("title"))
    r = r.join(known.select("movie_id"), "movie_id", "left_semi")
    assert_same(ratings.popular_movies(r, known), ratings.popular_movies_lookup(r, known), ordered=True)


def test_partitioning_changes_no_result(spark, sf001):
    lines = load_table(spark, sf001, "book_lines").select("value")
    assert_same(words.word_count(lines.repartition(7)), words.word_count(lines), ordered=True)
    links = load_table(spark, sf001, "hero_links")
    degrees = heroes.vertex_degree(links)
    assert_same(heroes.vertex_degree(links.repartition(5)), degrees)


ratings_rows = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1, 5), st.one_of(st.none(), st.integers(0, 5))),
    min_size=1,
    max_size=25,
)
