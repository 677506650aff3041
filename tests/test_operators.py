"""The general-purpose operators, column functions and readers, on small inputs,
plus plan shapes that matter at scale."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from emberline.functions import columns as C
from emberline.operators import relational as R
from emberline.plans import ratings


@pytest.fixture()
def people(spark):
    return spark.createDataFrame(
        [(1, "Ann", 20, 2), (2, "Bo", 20, 3), (3, "Cy", 21, None), (4, "Di", None, 6)],
        "person_id bigint, name string, age int, friend_count int",
    )


def test_projection_renaming_and_derivation(people):
    assert R.project_columns(people, "name").columns == ["name"]
    assert R.rename_columns(people, {"name": "who"}).columns[1] == "who"
    assert R.rename_columns(people, ["a", "b", "c", "d"]).columns == ["a", "b", "c", "d"]
    derived = R.derive_columns(people, {"double": F.col("friend_count") * 2})
    assert [r.double for r in derived.orderBy("person_id").collect()] == [4, 6, None, 12]


def test_casts_filters_and_lookup(spark, people):
    text = spark.createDataFrame([("7",), ("x",)], "v string")
    assert [r.v for r in R.cast_columns(text, {"v": "int"}).collect()] == [7, None]
    with pytest.raises(Exception):
        R.cast_columns(text, {"v": "int"}, strict=True).collect()
    assert R.filter_equals(people, "age", 20).count() == 2
    assert R.filter_contains(people, "name", "y").count() == 1
    assert R.filter_compound(people, (F.col("age") == 20) & (F.col("friend_count") > 2)).count() == 1
    assert [r.name for r in R.lookup_by_key(people, "person_id", 3, "name").collect()] == ["Cy"]
    assert R.lookup_by_key(people, "person_id", 99, "name").count() == 0


def test_aggregates(people):
    def d(df):
        return {tuple(r)[0]: tuple(r)[1:] for r in df.collect()}

    assert d(R.count_by_value(people, "age")) == {20: (2,), 21: (1,), None: (1,)}
    assert d(R.count_by_keys(people, "age", "name"))[20] in {("Ann", 1), ("Bo", 1)}
    assert d(R.sum_by_key(people, "age", "friend_count")) == {20: (5,), 21: (None,), None: (6,)}
    assert d(R.mean_by_key(people, "age", "friend_count"))[20] == (2.5,)
    assert d(R.min_by_key(people, "age", "friend_count"))[20] == (2,)
    assert d(R.max_by_key(people, "age", "friend_count"))[20] == (3,)
    assert R.global_min(people, "friend_count").first()[0] == 2
    assert R.count_rows(people).first()[0] == 4
    assert R.collect_values(people, "friend_count").first()[0] == [2, 3, 6]
    agg = R.aggregate_expressions(people, ["age"], [F.sum("friend_count").alias("s"), F.count("friend_count").alias("n")])
    assert d(agg)[21] == (None, 0)


def test_joins(spark, people):
    sums = R.sum_by_key(people, "age", "friend_count", "total")
    counts = R.count_by_value(people, "age", "people")
    joined = {r.age: (r.total, r.people) for r in R.join_aggregates(sums, counts, "age").collect()}
    assert joined == {20: (5, 2), 21: (None, 1)}
    as_text = spark.createDataFrame([("1", 10), ("x", 11)], "person_id string, score int")
    coerced = R.join_coerced_key(as_text, people, "person_id")
    assert [(r.person_id, r.name) for r in coerced.collect()] == [(1, "Ann")]
    dims = spark.createDataFrame([(20, "twenties")], "age int, label string")
    assert R.join_dimension(people, dims, "age").count() == 2
    lows = R.join_scalar_aggregate(people, "friend_count", "min")
    assert [r.person_id for r in lows.collect()] == [1]


def test_ordering_and_limits(people):
    assert [r.age for r in R.sort_ascending(people, "age").collect()] == [None, 20, 20, 21]
    assert [r.age for r in R.sort_descending(people, "age").collect()] == [21, 20, 20, None]
    assert R.top_one(people, "friend_count", ["person_id"]).first().person_id == 4
    assert R.limit_rows(people, 2).count() == 2
    ranked = R.top_k_per_group(people.where("age IS NOT NULL"), ["age"], [F.col("person_id").desc()], 1)
    assert sorted(r.person_id for r in ranked.collect()) == [2, 3]


def test_observed_count(spark):
    df = spark.range(100)
    observed, obs = R.observe_count(df, F.col("id") % 10 == 0)
    observed.write.format("noop").mode("overwrite").save()
    assert obs.get["n"] == 10


def test_column_functions(spark):
    row = spark.range(1).select(
        C.split_regex(F.lit("a,b;;c"), "[,;]+").alias("a"),
        C.split_literal(F.lit("a.b..c"), ".").alias("b"),
        C.split_whitespace(F.lit("  1\\t 2  3 ")).alias("c"),
        C.lowercase(F.lit("AbC")).alias("d"),
        C.format_label("%s:  %.2f", F.lit("S"), F.lit(21.555)).alias("e"),
        C.array_element(F.array(F.lit(1), F.lit(2)), 5).alias("f"),
        C.array_length(F.array(F.lit(1), F.lit(2))).alias("g"),
        C.array_tail_ids(F.array(F.lit("9"), F.lit("4"), F.lit("x"))).alias("h"),
        C.tenths_celsius_to_fahrenheit(F.lit(-100)).alias("i"),
        C.round_half_up(F.lit(2.5)).alias("j"),
        C.round_half_even(F.lit(2.5)).alias("k"),
        C.truncate_to_int(F.lit(-2.7)).alias("l"),
        C.square_root(F.lit(9.0)).alias("m"),
        C.guarded_divide(F.lit(1.0), F.lit(0.0)).alias("n"),
        C.other_of_pair(F.lit(5), F.lit(9), 5).alias("o"),
        C.utc_year(F.lit(datetime.datetime(2020, 12, 31, 23, 30, tzinfo=datetime.timezone.utc))).alias("p"),
    ).first()
    assert row.a == ["a", "b", "c"] and row.b == ["a", "b", "", "c"]
    assert row.d == "abc" and row.e == "S:  21.56" and row.f is None and row.g == 2
    assert row.h == [4, None] and row.i == 14.0 and row.j == 3 and row.k == 2 and row.l == -2
    assert row.m == 3.0 and row.n == 0.0 and row.o == 9 and row.p == 2020
    assert [r[0] for r in spark.createDataFrame([(["a", "b"],)], "x array<string>").select(C.explode_array("x")).collect()] == ["a", "b"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_a_bounded_sort(spark, data_root):
    plan = _plan(ratings.popular_movies_job(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_lookup_is_a_broadcast_join(spark, data_root):
    data = f"{data_root}/sf0.001"
    counts = R.count_by_value(ratings.load_table(spark, data, "ratings").select("movie_id"), "movie_id")
    looked_up = R.join_broadcast_lookup(counts, ratings.load_table(spark, data, "movies"), "movie_id", "title", "null")
    assert "BroadcastHashJoin" in _plan(looked_up)


def test_text_inputs_load_into_tables(spark, tmp_path):
    from emberline.sources.ingest import read_text_table

    # Made-up raw inputs in each text form.
    (tmp_path / "r").mkdir()
    (tmp_path / "r" / "u.data").write_text("196\t242\t3\t881250949\n186\t302\tx\t891717742\n")
    loaded = read_text_table(spark, "ratings", str(tmp_path / "r"))
    got = [tuple(r) for r in loaded.select("user_id", "movie_id", "rating", F.unix_seconds("rated_at")).collect()]
    assert got == [(196, 242, 3, 881250949), (186, 302, None, 891717742)]
    (tmp_path / "m").mkdir()
    (tmp_path / "m" / "u.item").write_bytes(
        "1|Café (1995)|01-Jan-1995||http://x|0|0|0|0|0|1|0|0|1|0|0|0|0|0|0|0|0|0|0\n"
        "2||||| 1|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0|0\n3|Short|1995-01-01\n".encode("latin-1")
    )
    movies = read_text_table(spark, "movies", str(tmp_path / "m")).orderBy("movie_id").collect()
    assert [tuple(m) for m in movies] == [
        (1, "Café (1995)", datetime.date(1995, 1, 1), "http://x", ["Comedy", "Drama"]),
        (2, None, None, None, []),
        (3, "Short", None, None, []),
    ]
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "book.txt").write_text("first line\n\nthird\n")
    book = read_text_table(spark, "book_lines", str(tmp_path / "b")).orderBy("line_no").collect()
    assert [(r.line_no, r.value) for r in book] == [(1, "first line"), (2, ""), (3, "third")]
    (tmp_path / "h").mkdir()
    (tmp_path / "h" / "names.txt").write_text('1 "24-HOUR MAN/EMMANUEL"\n2 "3-D MAN/CHARLES CHAN"\n')
    assert read_text_table(spark, "heroes", str(tmp_path / "h")).count() == 2


def test_raw_lines_load_with_bad_fields_as_null(spark, tmp_path):
    from emberline.plans.inventory import load_raw_lines

    # Made-up lines: bad numbers and dates, a quoted comma, missing fields.
    lines = {
        "persons": '1,"Doe, Ann",33,5\n2,Bo,x,5\n3,Cy\n',
        "purchases": "1,10,2.5\n1,11,\n2,12,two\n",
        "weather_obs": "S1,18000101,TMIN, -75 ,,,E,\nS1,18001301,TMIN,7.5,,,E,\nS1,18000102,TMAX,3000000000,,,E,\n",
    }
    for name, text in lines.items():
        (tmp_path / name).write_text(text)
    report = load_raw_lines(spark, {name: str(tmp_path / name) for name in lines}, str(tmp_path / "tables"))
    assert sorted(tuple(r) for r in report.collect()) == [
        ("persons", "age", 3, 2, 1),
        ("persons", "friend_count", 3, 1, 1),
        ("purchases", "amount", 3, 2, 1),
        ("weather_obs", "obs_date", 3, 1, 2),
        ("weather_obs", "value", 3, 2, 1),
    ]
    people = spark.read.parquet(str(tmp_path / "tables" / "persons.parquet")).orderBy("person_id").collect()
    assert [tuple(p) for p in people] == [(1, "Doe, Ann", 33, 5), (2, "Bo", None, 5), (3, "Cy", None, None)]


def test_broadcast_only_under_the_bound(spark, data_root):
    data = f"{data_root}/sf0.001"
    counts = R.count_by_value(ratings.load_table(spark, data, "ratings").select("movie_id"), "movie_id")
    movies = ratings.load_table(spark, data, "movies")
    small = R.join_broadcast_lookup(counts, movies, "movie_id", "title", "null")
    over = R.join_broadcast_lookup(counts, movies, "movie_id", "title", "null", max_rows=0)
    assert "BroadcastExchange" in _plan(small)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, over.collect()))
