"""Influence and shortest chains against brute force on small graphs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.operators import graph as graph_module
from emberline.operators import influence as influence_module
from emberline.operators.graph import connected_components, degrees_of_separation, shortest_chain
from emberline.operators.influence import influence
from emberline.operators.relational import frequent_keys, join_frequent
from emberline.session import committed


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def _dense_influence(pairs, follow=0.85):
    """From the linear equations of the walk."""
    ids = sorted({v for pair in pairs for v in pair if v is not None})
    at = {v: i for i, v in enumerate(ids)}
    steps = np.zeros((len(ids), len(ids)))
    for src, dst in pairs:
        if dst is not None:
            steps[at[dst], at[src]] += 1
    out = steps.sum(axis=0)
    steps = np.where(out > 0, steps / np.maximum(out, 1), 1 / len(ids))
    found = np.linalg.solve(np.eye(len(ids)) - follow * steps, np.full(len(ids), (1 - follow) / len(ids)))
    return dict(zip(ids, found, strict=True))


def _graphs():
    rng = np.random.default_rng(4)
    hub = [(i, 0) for i in range(1, 60)] + [(0, 1), (0, 1), (0, 2), (3, 3), (70, None), (71, 70)]
    ring = [(i, (i + 1) % 30) for i in range(30)]
    return [hub, ring, [(5, None)], [tuple(map(int, rng.integers(0, 80, 2))) for _ in range(300)]]


@pytest.mark.parametrize(("pairs", "follow"), list(zip(_graphs(), [0.5, 0.85, 0.85, 0.85], strict=True)))
def test_influence_matches_a_dense_calculation(spark, pairs, follow):
    want = _dense_influence(pairs, follow)
    got = {r.hero_id: r.influence for r in influence(_edges(spark, pairs), follow).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[v] - want[v]) <= 1e-3 * want[v] for v in want)
    assert abs(sum(got.values()) - 1) < 1e-9


def test_influence_goes_on_after_a_stop(spark, tmp_path, monkeypatch):
    """A run that breaks off leaves its rounds, and the next one starts from there."""
    pairs, state = _graphs()[0], str(tmp_path / "state")
    table = str(tmp_path / "edges")
    _edges(spark, pairs).write.parquet(table)
    written, write = [], influence_module.commit_parquet

    def stop_after_six(rows, prefix):
        written.append(prefix)
        if len(written) > 6:
            raise KeyboardInterrupt
        return write(rows, prefix)

    monkeypatch.setattr(influence_module, "commit_parquet", stop_after_six)
    with pytest.raises(KeyboardInterrupt):
        influence(spark.read.parquet(table), 0.5, state_dir=state)
    monkeypatch.undo()
    third = committed(spark, f"{state}/shares=3")
    got = {r.hero_id: r.influence for r in influence(spark.read.parquet(table), 0.5, state_dir=state).collect()}
    assert third and committed(spark, f"{state}/shares=3") == third
    want = _dense_influence(pairs, 0.5)
    assert all(abs(got[v] - want[v]) <= 1e-3 * want[v] for v in want)
    with pytest.raises(ValueError, match="another"):
        influence(spark.read.parquet(table), follow=0.6, state_dir=state)


def test_influence_takes_few_rounds_where_changes_fade_slowly(spark, tmp_path):
    """Two heroes that only link to each other pass their difference back and forth."""
    pairs = [*_graphs()[3], (100, 101), (101, 100), (3, 100), (4, 100)]
    table = str(tmp_path / "edges")
    _edges(spark, pairs).write.parquet(table)
    got = {r.hero_id: r.influence for r in influence(spark.read.parquet(table), state_dir=str(tmp_path / "state")).collect()}
    want = _dense_influence(pairs)
    assert all(abs(got[v] - want[v]) <= 1e-3 * want[v] for v in want)
    assert committed(spark, str(tmp_path / "state/shares=1")) and not committed(spark, str(tmp_path / "state/shares=40"))


def test_influence_without_edges(spark):
    assert influence(_edges(spark, [])).collect() == []


def _smallest_shortest(pairs, source, target, bound):
    """Over all paths, shortest first, then by ids."""
    paths = [[source]]
    for _ in range(bound + 1):
        hits = [p for p in paths if p[-1] == target]
        if hits:
            return min(hits)
        paths = [[*p, d] for p in paths for s, d in set(pairs) if s == p[-1] and d not in p]
    return []


def test_shortest_chains(spark):
    rng = np.random.default_rng(9)
    pairs = [tuple(map(int, rng.integers(0, 25, 2))) for _ in range(45)] + [(30, 31), (31, 32), (32, 33), (30, 34), (34, 35), (35, 33)]
    pairs += pairs[:10]
    asked = [(int(a), int(b), 10) for a, b in rng.integers(0, 25, (8, 2))] + [(30, 33, 3), (30, 33, 2), (4, 4, 10), (33, 30, 10)]
    edges = _edges(spark, pairs).cache()
    for source, target, bound in asked:
        got = [r.hero_id for r in shortest_chain(edges, source, target, bound).orderBy("step").collect()]
        assert got == _smallest_shortest(pairs, source, target, bound), (source, target, bound)


def _smallest_reachable(pairs):
    label = {v: v for pair in pairs for v in pair if v is not None}
    while True:
        before = dict(label)
        for a, b in pairs:
            if b is not None:
                label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


@pytest.mark.parametrize("max_key_rows", [7, 200_000])
def test_components_with_hubs_and_shared_labels(spark, max_key_rows):
    """A hub, a long path, a ring whose ids are out of order, and vertices of their own."""
    rng = np.random.default_rng(12)
    ring = [int(v) for v in 1000 + rng.permutation(20)]
    pairs = [(500, i) for i in range(100, 200)] + [(i, i + 1) for i in range(2000, 2030)]
    pairs += list(zip(ring, ring[1:] + ring[:1], strict=True)) + [(7, None), (8, 8), (150, 3), (150, 3)]
    got = connected_components(_edges(spark, pairs), max_key_rows=max_key_rows).collect()
    assert {r.hero_id: r.component_id for r in got} == _smallest_reachable(pairs)
    assert len(got) == len({v for pair in pairs for v in pair if v is not None})


def test_rows_of_a_frequent_key_are_dealt_over_tasks(spark):
    fact = spark.range(20_000).select(F.when(F.col("id") < 19_000, 1).otherwise(F.col("id")).alias("k"), "id")
    dim = spark.range(20_000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("twice"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = join_frequent(fact, dim, "k", frequent_keys(fact, "k", 500))
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 20_000 and max(sizes) < 10_000
        assert joined.where("twice <> 2 * k").isEmpty()
    finally:
        for name in settings:
            spark.conf.unset(name)


def _separation(pairs, source, target, bound):
    """Level by level from the source."""
    distance = {source: 0}
    for step in range(1, bound + 1):
        distance |= {b: step for a, b in pairs if distance.get(a) == step - 1 and b not in distance}
    if target not in distance:
        return source, target, False, None, 0
    into = sum(b == target and distance.get(a) == distance[target] - 1 for a, b in pairs)
    return source, target, True, distance[target], into


def test_degrees_of_separation_from_both_ends(spark):
    """Repeated edges, several ways through, one-way edges, bounds just too low, and unknown ids."""
    rng = np.random.default_rng(21)
    pairs = [tuple(map(int, rng.integers(0, 30, 2))) for _ in range(50)] + [(i, i + 1) for i in range(40, 46)]
    pairs += [(40, 50), (50, 42), (44, 51), (51, 46), (45, 46), (51, 46)] + pairs[:15]
    edges = _edges(spark, pairs).coalesce(1).cache()
    asked = [(int(a), int(b), 10) for a, b in rng.integers(0, 30, (4, 2))]
    for source, target, bound in [*asked, (40, 46, 10), (40, 46, 5), (46, 40, 10), (40, 41, 1), (99, 40, 10)]:
        got = tuple(degrees_of_separation(edges, source, target, bound).first())
        assert got == _separation(pairs, source, target, bound), (source, target, bound)


def test_degrees_of_separation_goes_on_from_its_state(spark, tmp_path):
    _edges(spark, [(i, i + 1) for i in range(6)]).write.parquet(str(tmp_path / "edges"))
    edges, state = spark.read.parquet(str(tmp_path / "edges")), str(tmp_path / "state")
    assert not degrees_of_separation(edges, 0, 5, 3, state).first()["found"]
    first = committed(spark, f"{state}/from=1")
    assert tuple(degrees_of_separation(edges, 0, 5, 10, state).first()) == (0, 5, True, 5, 1)
    assert first and committed(spark, f"{state}/from=1") == first


def test_searching_together_equals_searching_one_by_one(spark, tmp_path):
    from emberline.operators.graph import multi_source_bfs

    # 70 sources do not fit the bits of one number.
    edges = spark.createDataFrame([(i, (i * 7 + j) % 90) for i in range(80) for j in (1, 1, 3)], "src long, dst long")
    sources = spark.range(70).withColumnRenamed("id", "source")
    one_by_one = multi_source_bfs(edges, sources, 4).select("source", "hero_id", "distance")
    expected = sorted(map(tuple, one_by_one.collect()))
    for _ in range(2):  # the second time from stored levels
        together = multi_source_bfs(edges, sources, 4, str(tmp_path / "state"), count_edges=False)
        assert sorted(map(tuple, together.collect())) == expected
    stored = spark.read.parquet(str(tmp_path / "state" / "level=3"))
    assert stored.count() <= 2 * 90


def test_search_deals_edges_out_before_it_drops_repeats(spark, monkeypatch):
    """No task gathers all edges that it has read."""
    plans, write = {}, graph_module.commit_parquet

    def noted(rows, prefix):
        plans[prefix.rpartition("/")[2]] = rows._jdf.queryExecution().optimizedPlan().toString()
        return write(rows, prefix)

    monkeypatch.setattr(graph_module, "commit_parquet", noted)
    edges = _edges(spark, [(1, 2), (1, 2), (2, 3), (3, None)])
    sources = spark.createDataFrame([(1,), (2,)], "source bigint")
    got = {tuple(r) for r in graph_module.multi_source_bfs(edges, sources, count_edges=False).collect()}
    assert got == {(1, 1, 0), (1, 2, 1), (1, 3, 2), (2, 2, 0), (2, 3, 1)}
    assert "RepartitionByExpression [src" in plans["edges"]
