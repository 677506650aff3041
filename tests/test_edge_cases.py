"""Small inline inputs that pin the semantics of parsing, rounding, tokenising,
joins versus lookups, graph search and similarity."""

from __future__ import annotations

import datetime

import pytest

from emberline.functions.columns import parse_int_text, parse_yyyymmdd
from emberline.operators import graph
from emberline.operators.relational import join_broadcast_lookup, top_k
from emberline.plans import heroes, purchases, ratings, weather, words

RATINGS = "user_id bigint, movie_id bigint, rating int, rated_at timestamp"
T0 = datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc)


def test_lenient_and_strict_integer_parsing(spark):
    df = spark.createDataFrame([("7",), (" 3 ",), ("x",), ("3.7",), ("-9999",), ("+5",), ("99999999999",), (None,)], "v string")
    got = [r[0] for r in df.select(parse_int_text("v")).collect()]
    assert got == [7, 3, None, None, -9999, 5, None, None]
    with pytest.raises(Exception):
        df.select(parse_int_text("v", strict=True)).collect()


def test_date_parsing_rejects_invalid_dates(spark):
    df = spark.createDataFrame([("20150103",), ("20150230",), ("2015013",), ("abc",)], "d string")
    got = [r[0] for r in df.select(parse_yyyymmdd("d")).collect()]
    assert got == [datetime.date(2015, 1, 3), None, None, None]


def test_weather_tags_and_units(spark):
    rows = [("A", "TMIN", "-100"), ("A", "TMIN", "0"), ("A", "TMIN_EST", "-200"), ("A", "TMAX", "250"), ("B", "PRCP", "5"), ("A", "TMIN", "n/a")]
    df = spark.createDataFrame([(s, "20200101", e, v) for s, e, v in rows], "station_id string, obs_date string, element string, value string")
    assert [tuple(r) for r in weather.station_min_temperature(df).collect()] == [("A", 14.0)]
    assert [tuple(r) for r in weather.station_min_temperature(df, "contains").collect()] == [("A", -4.0)]
    assert [tuple(r) for r in weather.station_max_temperature(df).collect()] == [("A", 77.0)]
    assert [tuple(r) for r in weather.station_temperature_labels(df).collect()] == [("A", "A:  14.00")]


def test_ascii_word_tokens(spark):
    df = spark.createDataFrame([("Café, don't x_1.",), ("",), ("DON",)], "value string")
    got = {r.word: r.n for r in words.word_count(df).collect()}
    assert got == {"": 2, "don": 2, "caf": 1, "t": 1, "x_1": 1}
    uni = {r.word: r.n for r in words.word_count(df, drop_empty=True, unicode=True).collect()}
    assert uni["café"] == 1 and "" not in uni


def test_money_rounds_after_summing(spark):
    df = spark.createDataFrame([(1, 1, 0.004), (1, 2, 0.004)], "customer_id bigint, order_id bigint, amount float")
    assert [tuple(r) for r in purchases.customer_spend(df).collect()] == [(1, 0.01)]


def test_top_k_breaks_ties_by_id(spark):
    df = spark.createDataFrame([(7, 2), (3, 2), (5, 1)], "movie_id bigint, n bigint")
    assert [r.movie_id for r in top_k(df, "n", 1, tie_break=["movie_id"]).collect()] == [3]


def test_join_is_not_a_lookup(spark):
    r = spark.createDataFrame([(1, 1, 5, T0), (2, 1, 4, T0), (3, 2, 3, T0)], RATINGS)
    m = spark.createDataFrame([(1, "a"), (1, "b")], "movie_id bigint, title string")
    assert sorted(tuple(x) for x in ratings.popular_movies(r, m).collect()) == [(1, "a", 2), (1, "b", 2)]
    assert [tuple(x) for x in ratings.popular_movies_lookup(r, m, on_missing="null").collect()] == [(1, "b", 2), (2, None, 1)]
    with pytest.raises(Exception):
        ratings.popular_movies_lookup(r, m, on_missing="error").collect()
    ok = join_broadcast_lookup(r.where("movie_id = 1"), m, "movie_id", "title", on_missing="error")
    assert {x.title for x in ok.collect()} == {"b"}


def test_catalog_dedup_prefers_greatest_non_null_title(spark):
    m = spark.createDataFrame(
        [(1, "b", None, None, []), (1, "a", None, None, []), (2, None, None, None, ["x"]), (2, "z", None, None, []), (3, None, None, None, [])],
        "movie_id bigint, title string, release_date date, url string, genres array<string>",
    )
    got = {r.movie_id: r.title for r in ratings.movie_catalog_dedup(m).collect()}
    assert got == {1: "b", 2: "z", 3: None}


GRAPH = ["1 2 3 ", "1 4", "2 5", "3 5", "4", "5 1", "6", "", "   "]


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_degrees_by_tokeniser(spark):
    lines = _lines(spark, GRAPH)
    ws = {r.hero_id: r.degree for r in graph.vertex_degree(lines).collect()}
    sp = {r.hero_id: r.degree for r in graph.vertex_degree(lines, tokenizer="space").collect()}
    assert ws == {1: 3, 2: 1, 3: 1, 4: 0, 5: 1, 6: 0}
    assert sp[1] == 4 and sp[4] == 0 and sp[6] == 0


def test_edges_keep_id_only_lines(spark):
    edges = graph.parse_adjacency(_lines(spark, GRAPH))
    assert sorted(tuple(r) for r in edges.collect() if r.dst is None) == [(4, None), (6, None)]


def test_breadth_first_search_over_all_lines(spark, tmp_path):
    edges = graph.edge_list(_lines(spark, GRAPH))
    got = {r.hero_id: r.distance for r in graph.bfs_distances(edges, 1, 10, str(tmp_path / "a")).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 1, 5: 2}
    chain = graph.edge_list(_lines(spark, ["3", "2 3", "1 2"]))
    got = {r.hero_id: r.distance for r in graph.bfs_distances(chain, 1, 10, str(tmp_path / "b")).collect()}
    assert got == {1: 0, 2: 1, 3: 2}


def test_degrees_of_separation_report(spark, tmp_path):
    edges = graph.edge_list(_lines(spark, GRAPH))
    def run(target, depth, name):
        return tuple(graph.degrees_of_separation(edges, 1, target, depth, str(tmp_path / name)).first())
    assert run(5, 2, "a") == (1, 5, True, 2, 2)
    assert run(5, 1, "b") == (1, 5, False, None, 0)
    assert run(6, 10, "c") == (1, 6, False, None, 0)
    assert run(1, 10, "d") == (1, 1, True, 0, 0)


def test_search_resumes_from_persisted_levels(spark, tmp_path):
    edges = graph.edge_list(_lines(spark, GRAPH))
    state = str(tmp_path / "resume")
    graph.bfs_distances(edges, 1, 1, state).collect()
    got = {r.hero_id: r.distance for r in graph.bfs_distances(edges, 1, 10, state).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 1, 5: 2}


def test_connected_components_label_by_smallest_id(spark, tmp_path):
    lines = _lines(spark, ["9 8", "8 7", "7 3", "5", "10 11", "11 12", "12 13"])
    got = {r.hero_id: r.component_id for r in graph.connected_components(graph.parse_adjacency(lines), str(tmp_path)).collect()}
    assert got == {3: 3, 7: 3, 8: 3, 9: 3, 5: 5, 10: 10, 11: 10, 12: 10, 13: 10}


def test_names_of_extreme_heroes(spark):
    lines = _lines(spark, GRAPH)
    names = spark.createDataFrame([(2, "TWO"), (4, "FOUR")], "hero_id bigint, name string")
    deg = graph.vertex_degree(lines)
    assert [tuple(r) for r in heroes.most_connected(deg, names).collect()] == [(1, None, 3)]
    assert [tuple(r) for r in heroes.least_connected(deg, names).collect()] == [(4, "FOUR", 0)]
    assert [tuple(r) for r in heroes.least_connected_names(deg, names).collect()] == [(0, ["FOUR"])]


SIM = [(1, 10, 3), (1, 20, 4), (1, 30, 0), (2, 10, 4), (2, 20, 3), (3, 10, 5)]


def test_histogram_keys_sort_numerically(spark):
    r = spark.createDataFrame([(1, 1, 2, T0), (1, 2, 10, T0), (1, 3, None, T0)], RATINGS)
    assert [x.rating for x in ratings.rating_histogram(r).collect()] == [10, 2, None]


def test_quality_split_keeps_every_row(spark):
    r = spark.createDataFrame([(1, 1, 5, T0), (1, 1, 0, T0), (1, 2, None, T0), (1, 2, 9, T0)], RATINGS)
    valid, bad = ratings.split_rating_quality(r)
    assert valid.count() == 1
    assert sorted(x.reason for x in bad.collect()) == ["null_rating", "rating_out_of_range", "rating_out_of_range"]


def test_approx_top_words_are_exact_while_all_words_fit(spark):
    text = ["a b c a a", "b a z", "q r s t u v w"] * 50 + ["c c c c"]
    df = spark.createDataFrame([(x,) for x in text], "value string").repartition(4)
    exact = [tuple(r) for r in words.top_words(df, 3).collect()]
    approx = [tuple(r) for r in words.approx_top_words(df, 3, capacity=100).collect()]
    assert approx == exact


def test_split_hot_groups_give_every_pair_once(spark):
    from emberline.operators.relational import join_self_pairs

    rows = [(1, m, m % 5) for m in range(12)] + [(1, 3, 9), (2, 1, 1), (2, 2, 2), (3, 7, 7)]
    df = spark.createDataFrame(rows, "g bigint, item bigint, v int")
    brute = sorted(
        (g1, i1, i2, v1, v2) for g1, i1, v1 in rows for g2, i2, v2 in rows if g1 == g2 and i1 < i2
    )
    for bound in (2, 5, 1000):
        got = sorted(tuple(r) for r in join_self_pairs(df, "g", "item", ["v"], max_group_rows=bound).collect())
        assert got == brute


def test_pairs_get_more_tasks_when_there_are_more_of_them(spark):
    from emberline.operators.relational import join_self_pairs

    df = spark.createDataFrame([(g, m, 1) for g in range(40) for m in range(10)] + [(None, 1, 1)], "g bigint, item bigint, v int")
    for bound in (4, 1000):
        pairs = join_self_pairs(df, "g", "item", ["v"], max_group_rows=bound, task_pairs=100)
        assert pairs.count() == 40 * 45
        assert pairs.rdd.getNumPartitions() == 18
    assert join_self_pairs(df.where("g < 0"), "g", "item", ["v"]).count() == 0


def test_quality_splits_write_both_tables_in_one_pass(spark, tmp_path):
    from emberline.sources.tables import WEATHER_FIELDS

    r = spark.createDataFrame([(1, 1, 5, T0), (1, 1, 0, T0), (1, 2, None, T0)], RATINGS)
    cleaned, quarantine = ratings.write_rating_quality(r, str(tmp_path / "r"))
    assert ratings.read_split_table(spark, cleaned, ratings.CLEANED_RATINGS_SCHEMA).count() == 1
    bad = ratings.read_split_table(spark, quarantine, ratings.QUARANTINED_RATINGS_SCHEMA)
    assert sorted(x.reason for x in bad.collect()) == ["null_rating", "rating_out_of_range"]
    obs = spark.createDataFrame(
        [("S1", "20200101", "TMIN", " 12", None, None, "K", None), ("S1", "20200230", "TMAX", "5", None, None, "K", None), ("S2", "20200102", "PRCP", "n/a", "x", None, "K", "0700")],
        ", ".join(f"{c} string" for c in WEATHER_FIELDS),
    )
    cleaned, quarantine = weather.write_weather_quality(obs, str(tmp_path / "w"))
    assert [tuple(x) for x in weather.read_cleaned_weather(spark, cleaned).collect()] == [("S1", datetime.date(2020, 1, 1), "TMIN", 12)]
    raw = sorted(tuple(x) for x in weather.read_quarantined_weather(spark, quarantine).collect())
    assert raw == [("S1", "20200230", "TMAX", "5", None, None, "K", None), ("S2", "20200102", "PRCP", "n/a", "x", None, "K", "0700")]


def test_late_report_follows_file_then_row_order(spark, tmp_path):
    def ts(h):
        return T0 + datetime.timedelta(hours=h)

    folder = str(tmp_path / "ratings")
    # Made-up arrivals: the first file runs to hour 10, the second starts 3 hours behind.
    spark.createDataFrame([(1, 1, 3, ts(0)), (2, 1, 3, ts(10)), (3, 1, 3, ts(9.5))], RATINGS).coalesce(1).write.parquet(f"{folder}/part=a")
    spark.createDataFrame([(4, 1, 3, ts(7)), (5, 1, 3, ts(12)), (6, 1, 3, ts(10.5))], RATINGS).coalesce(1).write.parquet(f"{folder}/part=b")
    r = spark.read.schema(RATINGS).parquet(f"{folder}/part=a", f"{folder}/part=b")
    got = sorted((x.user_id, x.lag_seconds) for x in ratings.late_ratings_report(r, block_rows=2).collect())
    assert got == [(4, 3 * 3600), (6, int(1.5 * 3600))]


def test_whole_numbers_in_station_readings(spark):
    """Made-up readings: large values count, a line break at the end does not belong to a number."""
    values = ["3000000000", "12\n", " -5 ", "3.5", ""]
    obs = spark.createDataFrame([(f"S{i}", "20200101", "TMIN", v) for i, v in enumerate(values)], "station_id string, obs_date string, element string, value string")
    found = {r.station_id: r.min_temp_f for r in weather.station_min_temperature(obs).collect()}
    assert found == {"S0": 3000000000 * 0.1 * 1.8 + 32, "S2": -5 * 0.1 * 1.8 + 32}
    parsed = obs.select(parse_int_text("value")).collect()
    assert [r[0] for r in parsed] == [None, None, -5, None, None]


def test_search_state_of_another_request_is_refused(spark, tmp_path):
    path = str(tmp_path / "edges")
    spark.createDataFrame([(1, 2), (2, 3), (9, 1)], "src bigint, dst bigint").write.parquet(path)
    edges, state = spark.read.parquet(path), str(tmp_path / "state")
    first = sorted(map(tuple, graph.bfs_distances(edges, 1, state_dir=state).collect()))
    assert sorted(map(tuple, graph.bfs_distances(edges, 1, state_dir=state).collect())) == first
    with pytest.raises(ValueError, match="another search"):
        graph.bfs_distances(edges, 9, state_dir=state)
    with pytest.raises(ValueError, match="another search"):
        graph.connected_components(edges, state_dir=state)


def test_rows_are_dealt_out_before_raters_are_counted(spark):
    """No task gathers the users of all rows that it has read."""
    from emberline.plans.ratings import movie_rating_stats

    ratings = spark.createDataFrame(
        [(1, 7, 5), (1, 7, None), (2, 7, 2), (3, 8, None), (2, 9, 0)], "user_id bigint, movie_id bigint, rating int"
    )
    stats = movie_rating_stats(ratings, spark.createDataFrame([(7, "B"), (7, "A")], "movie_id bigint, title string"))
    assert "RepartitionByExpression [movie_id" in stats._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in stats.collect()} == {(7, "B", 3, 2, 3.5, 2), (8, None, 1, 0, None, 1), (9, None, 1, 1, 0.0, 1)}
