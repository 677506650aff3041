"""Influence of a graph's vertices: the share of steps that a random walker spends at each.

At each step the walker follows one of the vertex's edges, all equally likely, or jumps to
any vertex. As jumps lead everywhere alike, shares are in proportion to weights that solve

    weight = 1 + follow * sum(weight of each edge's source / edges of that source)

Every vertex passes its weight on, round after round, until the equation holds closely enough.
Each round is one join of the weights to the edges and one sum per vertex, which starts within
the tasks, so neither a vertex that many link to nor one with many links gathers its edges in
one place. The edges stay where they are, by source; only weights and gains are sent. What is
left to do shrinks at a vertex by much the same factor in each round, so some early rounds add
all that is then to be expected, which halves their number or better.

Rounds are written to a state folder, and a stopped run goes on after the last one that finished.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from emberline.operators.graph import same_request
from emberline.session import _join, commit_parquet, committed, fresh_dir

LINKS_SCHEMA = "src bigint, dst bigint, n bigint"
SHARES_SCHEMA = "hero_id bigint, edges_out bigint, weight double, step double"
#: Rounds that add what is to be expected. They are few, since a wrong guess costs rounds.
GUESSED = (7, 14, 21, 28, 35)


def influence(edges: DataFrame, follow: float = 0.85, tolerance: float = 1e-3, state_dir: str | None = None) -> DataFrame:
    """``(hero_id, influence)`` for every vertex of ``edges`` (``src, dst``), which sums to 1.

    ``follow`` is the probability of taking an edge; from a vertex without edges the walker
    always jumps. Repeated edges and edges from a vertex to itself count each time. An edge
    whose ``dst`` is null only names a vertex. Each influence is within ``tolerance`` of its
    true value, as a share of it.
    """
    if not 0 <= follow < 1:
        raise ValueError("follow must be at least 0 and below 1")
    spark = edges.sparkSession
    root = state_dir or fresh_dir(spark, "influence")
    if state_dir:
        same_request(root, edges, "influence", follow, tolerance)
    edges = edges.where(F.col("src").isNotNull())
    links = _join(root, "links")
    links_path = committed(spark, links) or commit_parquet(
        edges.where(F.col("dst").isNotNull()).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")), links
    )
    links_table = spark.read.schema(LINKS_SCHEMA).parquet(links_path)

    def shares(done: int) -> str:
        return _join(root, f"shares={done}")

    done = 0
    while committed(spark, shares(done + 1)):
        done += 1
    start = committed(spark, shares(done))
    if start is None:
        ends = edges.select(F.col("src").alias("hero_id"), F.col("dst").isNotNull().cast("bigint").alias("out"))
        ends = ends.unionByName(edges.where(F.col("dst").isNotNull()).select(F.col("dst").alias("hero_id"), F.lit(0).cast("bigint").alias("out")))
        vertices = _join(root, "vertices")
        vertices_path = committed(spark, vertices) or commit_parquet(ends.groupBy("hero_id").agg(F.sum("out").alias("edges_out")), vertices)
        found = spark.read.schema("hero_id bigint, edges_out bigint").parquet(vertices_path)
        start = commit_parquet(found.select("*", F.lit(1 / (1 - follow)).alias("weight"), F.lit(0.0).alias("step")), shares(0))
    before = spark.read.schema(SHARES_SCHEMA).parquet(start)
    count = before.count()

    # Let each weight miss its equation by at most x * max(1, weight / ahead). An error of 1 at every
    # vertex adds up to the true weights W, and one of W to ``ahead`` times W at most: it never grows,
    # and after so many rounds less than 1 is left of it. So weights are wrong by 2 * x of their
    # value at most, and shares by twice that.
    ahead = math.ceil(math.log(count / (1 - follow) ** 2) / -math.log(follow)) + 1 if count and follow else 1
    missed = F.max(F.abs("step") / F.greatest(F.lit(1.0), F.col("weight") / ahead)).alias("missed")
    off = before.agg(missed).first()["missed"] if done and done not in GUESSED else math.inf
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = links_table.repartition(width, "src").persist()
    while count and 4 * off > tolerance:
        given = before.where("edges_out > 0").select(F.col("hero_id").alias("src"), (F.col("weight") / F.col("edges_out")).alias("given"))
        gains = placed.join(given, "src").select(F.col("dst").alias("hero_id"), (F.col("given") * F.col("n")).alias("gain"))
        own = before.select("hero_id", F.lit(0.0).alias("gain"), "edges_out", F.col("weight").alias("old"), F.col("step").alias("last"))
        after = (
            own.unionByName(gains, allowMissingColumns=True)
            .groupBy("hero_id")
            .agg(F.max("edges_out").alias("edges_out"), (1 + follow * F.sum("gain")).alias("weight"), F.max("old").alias("old"), F.max("last").alias("last"))
            .select("hero_id", "edges_out", "weight", (F.col("weight") - F.col("old")).alias("step"), "last")
        )
        done += 1
        if done in GUESSED:
            factor = F.when(F.col("last") != 0, F.greatest(F.lit(-follow), F.least(F.lit(follow), F.col("step") / F.col("last")))).otherwise(0.0)
            after = after.withColumn("weight", F.col("weight") + F.col("step") * factor / (1 - factor))
        seen = Observation(f"influence-{done}")
        path = commit_parquet(after.drop("last").observe(seen, missed), shares(done))
        off = math.inf if done in GUESSED else seen.get["missed"]
        before = spark.read.schema(SHARES_SCHEMA).parquet(path)
    placed.unpersist()
    total = before.agg(F.sum("weight")).first()[0] or 1.0
    return before.select("hero_id", (F.col("weight") / total).alias("influence"))
